"""Check jobs against hand-computed results on small synthetic inputs covering boundary values and ties."""

import math
from datetime import date
from decimal import Decimal

import pytest

from railtide.catalog import all_jobs
from railtide.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_same_rows, at, make_poll, collect_rows, write_tables

DAY = date(2025, 3, 3)
# 50 km expressed in degrees of latitude.
FIFTY_KM_IN_DEGREES = math.degrees(50 / 6371)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_delay_rows(columns: str, *rows: tuple) -> list[dict]:
    return [row | {"id": row_id} for row_id, row in enumerate(table(columns, *rows))]


def make_status_polls(*seconds_and_statuses: tuple, **overrides) -> list[dict]:
    return [
        make_poll(second, [], http_status=status, **overrides)
        for second, status in seconds_and_statuses
    ]


def make_board_entry(delay, **overrides) -> dict:
    return {"tripId": "t", "line": {"name": "S1"}, "delay": delay} | overrides


# Run 1: validation R-squared scores of 1, 0.75 and -3 give weights of 4/7, 3/7 and 0. The ensemble predicts 5, 10 and 11.
# Run 2: the label is constant and no model predicts it exactly, so weights are equal. The ensemble predicts 3.
SCORE_TABLES = {
    "holdout_scores": table(
        " ".join(TABLE_SCHEMAS["holdout_scores"]),
        (1, 1, "validation", 0, 0, 1, 4),
        (2, 1, "validation", 4, 4, 3, 0),
        (3, 1, "validation", 9, None, 0, 0),
        (4, 1, "test", 5, 2, 9, 5),
        (5, 1, "test", 10, 7, 14, 5),
        (6, 1, "test", 6, 14, 7, 6),
        (7, 2, "validation", 1, 2, 2, 2),
        (8, 2, "test", 11, 0, 3, 6),
    )
}

CASES = {
    "ensemble_weights": (
        SCORE_TABLES,
        table(
            "run_id model samples r2 weight",
            (1, "xgb", 2, 1, 4 / 7),
            (1, "rf", 2, 0.75, 3 / 7),
            (1, "gaussian", 2, -3, 0),
            *((2, model, 1, 0, 1 / 3) for model in ("xgb", "rf", "gaussian")),
        ),
    ),
    "model_comparison": (
        SCORE_TABLES,
        table(
            "run_id model samples r2 mae",
            (1, "xgb", 3, 1 - 82 / 14, 14 / 3),
            (1, "rf", 3, 1 - 33 / 14, 3),
            (1, "gaussian", 3, 1 - 25 / 14, 5 / 3),
            (1, "ensemble", 3, 1 - 25 / 14, 5 / 3),
            *(
                (2, model, 1, 0, mae)
                for model, mae in (
                    ("xgb", 11),
                    ("rf", 8),
                    ("gaussian", 5),
                    ("ensemble", 8),
                )
            ),
        ),
    ),
    "weighted_vs_equal_ensemble": (
        SCORE_TABLES,
        table(
            "run_id test_samples best_member weighted_mae equal_mae best_member_mae",
            (1, 3, "xgb", 5 / 3, (1 / 3 + 4 / 3 + 3) / 3, 14 / 3),
            (2, 1, "xgb", 8, 8, 11),
        ),
    ),
    "fixed_range_calibration": (
        SCORE_TABLES,
        table(
            "model margin_68 margin_99",
            ("xgb", 8.12, 10.91),
            ("rf", 4.16, 7.88),
            ("gaussian", 5, 5),
            ("ensemble", 5.12, 7.91),
        ),
    ),
    "advice_confusion": (
        {
            "holdout_scores": table(
                "run_id split_name actual_minutes xgb rf gaussian",
                (1, "validation", 1, 1, 0, 0),
                *(
                    (1, "test", *minutes, 0, 0)
                    for minutes in ((5, 5), (-1, 5.1), (5.1, 10), (10, 10.1), (10, 11))
                ),
            )
        },
        table(
            "needed advised samples share_of_needed",
            ("normal", "normal", 1, 0.5),
            ("normal", "monitor", 1, 0.5),
            ("normal", "hold", 0, 0),
            ("monitor", "normal", 0, 0),
            ("monitor", "monitor", 1, 1 / 3),
            ("monitor", "hold", 2, 2 / 3),
            ("hold", "normal", 0, None),
            ("hold", "monitor", 0, None),
            ("hold", "hold", 0, None),
        ),
    ),
    "late_train_detection": (
        {
            "holdout_scores": table(
                "run_id split_name actual_minutes xgb rf gaussian",
                *(
                    (1, "test", *minutes)
                    for minutes in ((5, 5, 6, 0), (6, 5, 6, 9), (9, 6, 6, 9))
                ),
            )
        },
        table(
            "model late_samples late_recall punctual_recall balanced_accuracy",
            ("xgb", 2, 0.5, 1, 0.75),
            ("rf", 2, 1, 0, 0.5),
            ("gaussian", 2, 1, 1, 1),
            ("ensemble", 2, 1, 1, 1),
        ),
    ),
    "line_delay_history": (
        {
            "board_polls": [
                make_poll(
                    899,
                    [
                        make_board_entry(119),
                        make_board_entry(-60),
                        make_board_entry("60"),
                    ],
                ),
                *[make_poll(1800, [make_board_entry(120)])] * 2,
            ]
        },
        table(
            "slot_label entries mean_delay",
            ("08:00", 2, 0.5),
            ("08:15", 0, None),
            ("08:30", 1, 2),
        ),
    ),
    "trip_delay_tracking": (
        {
            "board_polls": [
                make_poll(
                    1,
                    [
                        make_board_entry(-60, direction="East"),
                        make_board_entry(59),
                        make_board_entry(None),
                    ],
                ),
                make_poll(2, [make_board_entry(None, delayInMinutes=9)], api="vbb"),
                *[make_poll(3, [make_board_entry(120, line=None)])] * 2,
            ]
        },
        table(
            "line_name direction sightings revisions last_seen_at first_delay last_delay max_delay",
            ("S1", "East", 4, 1, at(3), 0, 2, 9),
        ),
    ),
    "route_distance_gaps": (
        {
            "board_polls": [
                make_poll(
                    1,
                    [
                        {"direction": name}
                        for name in ("ÖST", "öst", "öst ", "West", "B", None)
                    ],
                )
            ],
            "route_distances": table(
                "from_station to_direction distance_km",
                ("A", "öst", 7),
                ("A", "West", 8),
                ("B", "a", 9),
            ),
        },
        table(
            "direction departures known distance_km",
            ("öst", 2, True, 7),
            *((direction, 1, False, 50) for direction in ("öst ", "west", "b", "")),
        ),
    ),
    "board_source_choice": (
        {
            "board_polls": [
                *(make_poll(1, [{}], api="vbb"), make_poll(2, [{}])),
                *(
                    make_poll(3, [], cycle_id=2),
                    make_poll(4, [{}], cycle_id=2, api="vbb"),
                ),
                *(
                    make_poll(5, [{}], cycle_id=3, http_status=500),
                    make_poll(6, [{}], cycle_id=3, api="other"),
                ),
            ]
        },
        table(
            "visits v6_visits vbb_visits unserved_visits last_served_at",
            (3, 1, 1, 1, at(4)),
        ),
    ),
    "api_outages": (
        {
            "board_polls": make_status_polls(
                *enumerate(
                    (500, 500, 200, None, 429, 500, 503, 500, 200, 500, 500, 500)
                )
            )
        },
        table(
            "first_poll_id tripped_at last_failed_at recovered_at failures stations_hit",
            (3, at(6), at(7), at(8), 4, 1),
            (9, at(11), at(11), None, 3, 1),
        ),
    ),
    "request_pacing": (
        {
            "board_polls": [
                *make_status_polls(
                    (0, 200), (10, 200), (19, 429), (78, 429), (138, 200)
                ),
                make_poll(1, [], cycle_id=2),
            ]
        },
        table(
            "report_date requests too_soon limited too_soon_limited pauses_cut_short",
            (DAY, 6, 1, 2, 1, 1),
        ),
    ),
    "retry_outcomes": (
        {
            "board_polls": make_status_polls(*enumerate((500, 200, 200, 500, 200)))
            + make_status_polls((9, 200), cycle_id=2)
        },
        table(
            "attempt requests needed first_answers success_rate",
            (1, 2, 2, 1, 0.5),
            (2, 1, 1, 1, 1),
            (3, 1, 0, 0, None),
            (4, 2, 0, 0, None),
        ),
    ),
    "stream_api_health": (
        {
            "board_polls": make_status_polls(
                (600, 200),
                (600, 200),
                (601, 429),
                (899, None),
                (900, 200),
                landed_at=at(900),
            )
        },
        table(
            "period_start requests answered limited failed availability late_polls",
            (at(0), 3, 1, 1, 1, 1 / 3, 1),
            (at(900), 1, 1, 0, 0, 1, 0),
        ),
    ),
    "stream_training_dedup": (
        {
            "training_rows": table(
                "delay_minutes source",
                (0.0, None),
                (-0.0, None),
                (0.0, "real"),
                (0.0, "Real"),
            )
        },
        table("delay_minutes source", (0, None), (0, "real"), (0, "Real")),
    ),
    "source_counts": (
        {
            "training_rows": [
                {"source": source}
                for source in ("real", "real_fused", "synthetic", "Real", None)
            ]
        },
        table(
            "total_rows real_rows fused_rows synthetic_rows other_rows measured_share",
            (5, 1, 1, 1, 2, 0.4),
        ),
    ),
    "real_vs_synthetic": (
        {
            "training_rows": table(
                "is_peak_hour is_cologne_bottleneck source delay_minutes",
                (0, 0, "real", 1),
                (0, 0, "real_fused", 2),
                (0, 0, "Real", 9),
                (1, 0, "real", 4),
                *((0, 0, "synthetic", minutes) for minutes in (2, 3, 3, 4)),
            )
        },
        table(
            "is_peak_hour measured_rows synthetic_rows measured_mean synthetic_mean max_share_gap",
            (0, 2, 4, 1.5, 3, 0.75),
            (1, 1, 0, 4, None, None),
        ),
    ),
    "station_delay_impact": (
        {
            "stations": table("id name", (1, "A"), (2, "B")),
            "real_delays": make_delay_rows(
                "station_id is_peak_hour is_cologne_bottleneck delay_minutes",
                (1, False, False, 0),
                (1, False, True, 2),
                (1, True, True, 3),
                (1, None, None, 11),
                (1, True, True, None),
            ),
        },
        table(
            "name observations mean_delay median_delay peak_ratio hub_ratio",
            ("A", 4, 4, 2.5, 3, None),
            ("B", 0, None, None, None, None),
        ),
    ),
    "hour_weekday_profile": (
        {
            "real_delays": make_delay_rows(
                "day_of_week time_of_day delay_minutes",
                *(
                    (0, 8, Decimal(minutes))
                    for minutes in ("5", "5", "5.01", "10", "10.01")
                ),
                (None, 8, 1),
            )
        },
        table(
            "observations mean_delay normal_count monitor_count hold_count",
            (4, 7.505, 1, 2, 1),
        ),
    ),
    "delay_tail_fit": (
        {
            "real_delays": make_delay_rows(
                "is_peak_hour is_cologne_bottleneck delay_minutes",
                (True, True, 5),
                (True, True, 10),
                (True, True, 40),
            )
        },
        table(
            "observations tail_observations tail_exponent mean_excess power_law_advantage",
            (3, 2, 1 + 1 / math.log(4), 20, -math.log(math.log(4))),
        ),
    ),
    "zone_delay_exposure": (
        {
            "zones": table(
                "zone_name latitude longitude population",
                ("here", 48, 11, 2_000_000),
                ("away", 48 + FIFTY_KM_IN_DEGREES, 11, 500_000),
            ),
            "stations": table("id latitude longitude", (1, 48, 11), (2, 0, 11)),
            "real_delays": make_delay_rows(
                "station_id delay_minutes api_timestamp",
                (1, 1, at(0)),
                (1, 5, at(9)),
                (2, 9, at(0)),
            ),
        },
        table(
            "zone_name report_date exposure delay_load weighted_delay",
            ("here", DAY, 4, 12, 3),
            ("away", DAY, math.exp(-0.5), 3 * math.exp(-0.5), 3),
        ),
    ),
    "station_lookup": (
        {
            "station_records": table(
                "record_id name eva",
                (5, "A", "1"),
                (3, "A", None),
                (1, "a", "2"),
                (2, None, "3"),
            ),
            "journey_requests": table(
                "request_id station_name", (1, "A"), (1, "A"), (2, "A "), (3, None)
            ),
        },
        table(
            "request_id found record_id eva",
            (1, True, 3, None),
            (2, False, None, None),
            (3, False, None, None),
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    result_df = all_jobs()[name](spark, write_tables(tmp_path, **tables))
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)
