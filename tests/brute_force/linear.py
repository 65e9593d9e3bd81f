"""Reference ridge regression (least squares on the full matrix) and delay propagation (fixed-point iteration)."""

import math
from datetime import UTC, datetime
from statistics import fmean

import numpy as np

from railtide.sources.schemas import NUMERIC_COLUMNS
from tests.support import group_rows


def features(row: dict) -> dict[str, float]:
    base_features = {name: float(row[name]) for name in NUMERIC_COLUMNS[:-1]}
    cologne_effect = 2 * base_features["is_cologne_bottleneck"]
    peak_effect = 1.5 * base_features["is_peak_hour"]
    return base_features | {
        "cologne_effect": cologne_effect,
        "peak_effect": peak_effect,
        "distance_decay": math.exp(-base_features["distance_km"] ** 2 / 5000),
        "cologne_peak_interaction": cologne_effect * peak_effect,
        "cologne_kernel": cologne_effect,
    }


def build_design_matrix(
    rows: list[dict], extra_features: tuple[str, ...] = ()
) -> np.ndarray:
    """Build a matrix with one row per sample: its features, any extra features, and a 1 for the intercept."""
    matrix = [
        [*features(row).values(), *(row[name] for name in extra_features), 1.0]
        for row in rows
    ]
    return np.array(matrix).reshape(len(rows), 11 + len(extra_features))


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([float(row["delay_minutes"]) for row in rows])


def ridge(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit ridge regression, encoding the L2 penalty as one extra row per feature."""
    penalty = np.eye(matrix.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([matrix, penalty]), np.append(target, np.zeros(len(penalty)))
    )[0]


def is_complete(row: dict) -> bool:
    return all(row[name] is not None for name in NUMERIC_COLUMNS)


def ridge_model(tables):
    rows = list(filter(is_complete, tables["training_rows"]))
    terms = [*features(dict.fromkeys(NUMERIC_COLUMNS, 0)), "intercept"]
    for term, value in zip(terms, ridge(build_design_matrix(rows), labels(rows))):
        yield {
            "term": term,
            "coefficient": float(value) if rows else None,
            "rows_used": len(rows),
        }


def zone_aware_ridge(tables):
    zone_influence = {
        station_id: sum(
            zone["population"]
            / 1e6
            * math.exp(-_distance_km(station, zone) ** 2 / 5000)
            for zone in tables["zones"]
        )
        for station_id, station in _get_stations_with_coordinates(tables).items()
    }
    rows = [
        row | {"pull": zone_influence[row["station_id"]]}
        for row in _get_timestamped_delays(tables)
        if is_complete(row)
    ]
    cutoff = datetime(2025, 2, 15, tzinfo=UTC)
    train, test = (
        [row for row in rows if (row["api_timestamp"] < cutoff) == is_train]
        for is_train in (True, False)
    )
    for variant, extra_features in (("plain", ()), ("with_zones", ("pull",))):
        coefficients = ridge(build_design_matrix(train, extra_features), labels(train))
        residuals = (
            labels(test) - build_design_matrix(test, extra_features) @ coefficients
        )
        yield {
            "variant": variant,
            "train_rows": len(train),
            "test_rows": len(test),
            "test_r2": (
                float(1 - np.mean(residuals**2) / labels(test).var()) if test else None
            ),
            "test_mae": float(np.abs(residuals).mean()) if test else None,
            "zone_coefficient": (
                float(coefficients[-2]) if extra_features and train else None
            ),
        }


def zone_delay_propagation(tables):
    zones = sorted(tables["zones"], key=lambda zone: zone["zone_name"])
    edge_weights = np.array(
        [
            [0 if a is b else math.exp(-_distance_km(a, b) ** 2 / 1800) for b in zones]
            for a in zones
        ]
    )
    nearest_zone = {
        station_id: np.argmin([_distance_km(station, zone) for zone in zones])
        for station_id, station in _get_stations_with_coordinates(tables).items()
    }
    enriched_delays = [
        row
        | {"day": row["api_timestamp"].date(), "zone": nearest_zone[row["station_id"]]}
        for row in _get_timestamped_delays(tables)
    ]
    for (day,), rows in group_rows(enriched_delays, "day").items():
        mean_delays = np.zeros(len(zones))
        for (index,), delays in group_rows(rows, "zone").items():
            mean_delays[index] = fmean(labels(delays))
        propagated_delays = mean_delays
        for _ in range(80):
            propagated_delays = (
                mean_delays
                + edge_weights @ propagated_delays / edge_weights.sum(axis=1)
            ) / 2
        for zone, before, after in zip(
            zones, mean_delays.tolist(), propagated_delays.tolist()
        ):
            yield {
                "zone_name": zone["zone_name"],
                "report_date": day,
                "own_delay": before,
                "settled_delay": after,
            }


def _get_stations_with_coordinates(tables) -> dict[int, dict]:
    return {
        row["id"]: row
        for row in tables["stations"]
        if row["latitude"] and row["longitude"] is not None
    }


def _get_timestamped_delays(tables) -> list[dict]:
    geocoded_stations = _get_stations_with_coordinates(tables)
    delays = [
        row
        for row in tables["real_delays"]
        if row["api_timestamp"] and row["delay_minutes"] is not None
    ]
    return [row for row in delays if row["station_id"] in geocoded_stations]


def _distance_km(a: dict, b: dict) -> float:
    """Compute great-circle distance from the chord length, as an independent check on the haversine formula."""

    def to_unit_vector(location: dict) -> tuple[float, float, float]:
        lat = math.radians(location["latitude"])
        lon = math.radians(location["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
