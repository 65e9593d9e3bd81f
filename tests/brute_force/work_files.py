"""Reference implementations that parse observation files, connection logs and experiment logs line by line."""

import csv
import math
import re
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby, takewhile
from statistics import fmean, stdev

from railtide.sources.schemas import OBSERVATION_SCHEMA
from tests.support import group_rows

ENSEMBLE_MEMBERS = ("xgb", "rf", "gaussian")


def training_file_load(tables):
    for (path,), _, lines in _iter_matching_files(
        tables, r"(raw/training_data_[^/]*\.csv)"
    ):
        header = next(csv.reader(lines[:1]))
        for fields in csv.reader(line for line in lines[1:] if line.strip()):
            try:
                raw_row = dict(zip(header, fields, strict=True))
                raw_row["observed_at"] = raw_row.get("timestamp")
                yield {"path": path} | {
                    name: _parse_value(raw_row.get(name), kind)
                    for name, kind in OBSERVATION_SCHEMA.items()
                }
            except ValueError:
                continue


def training_merge_dedup(tables):
    old_counts, new_counts = (
        Counter(tuple(row[name] for name in OBSERVATION_SCHEMA) for row in rows)
        for rows in (tables["training_rows"], training_file_load(tables))
    )
    for values in old_counts | new_counts:
        yield dict(zip(OBSERVATION_SCHEMA, values)) | {
            "old_copies": old_counts[values],
            "new_copies": new_counts[values],
        }


def connection_log_outages(tables):
    for (collector,), _, lines in _iter_matching_files(
        tables, r"probes/([^/]+)/api_connection_log\.csv"
    ):
        parsed_lines = [_parse_probe(line) for line in lines if line.strip()]
        probes = sorted(set(parsed_lines) - {None})
        failure_streaks = [
            len(list(run)) for ok, run in groupby(ok for _, ok in probes) if not ok
        ]
        yield {
            "collector": collector,
            "probes": len(probes),
            "failures": sum(failure_streaks),
            "bad_lines": parsed_lines.count(None),
            "availability": fmean(ok for _, ok in probes) if probes else None,
            "longest_streak": max(failure_streaks, default=0),
            "outages": sum(length >= 3 for length in failure_streaks),
            "last_ok_at": max((time for time, ok in probes if ok), default=None),
        }


def run_log_metrics(tables):
    for run, _, lines in _iter_run_files(tables, "full.log"):
        for block_number, block in enumerate(_split_blocks(lines), 1):
            for model, (r2, mae) in _parse_metrics(block).items():
                yield run | {
                    "block": block_number,
                    "model": model,
                    "r2": r2,
                    "mae": mae,
                }


def experiment_log_build(tables):
    for run, file, lines in _iter_run_files(tables, "full.log"):
        block = next(iter(_split_blocks(lines)), [])
        metrics = dict.fromkeys(
            (*ENSEMBLE_MEMBERS, "ensemble"), (None, None)
        ) | _parse_metrics(block)
        weights_line = next((line for line in block if "Saved weights:" in line), "")
        weights = dict(re.findall(r"'(\w+)': ([^,}]*)", weights_line))
        yield (
            run
            | {
                "finished_at": file["modified_at"],
                "ensemble_mae": metrics["ensemble"][1],
            }
            | {f"{model}_r2": r2 for model, (r2, _) in metrics.items()}
            | {
                f"{model}_weight": _try_parse_number(weights.get(model, ""))
                for model in ENSEMBLE_MEMBERS
            }
        )


def run_sample_predictions(tables):
    for run, _, lines in _iter_run_files(tables, "full.log"):
        start = next(
            (index for index, line in enumerate(lines) if "SAMPLE PREDICTIONS" in line),
            len(lines),
        )
        split_lines = [
            line.removesuffix(" min").rpartition(":")
            for line in takewhile(bool, lines[start + 1 :])
        ]
        parsed_lines = [
            (label.strip(" "), _try_parse_number(text))
            for label, colon, text in split_lines
            if colon
        ]
        samples = [
            (label, minutes) for label, minutes in parsed_lines if minutes is not None
        ]
        for position, (label, minutes) in enumerate(samples, 1):
            yield run | {
                "position": position,
                "label": label,
                "predicted_minutes": minutes,
            }


def run_weight_files(tables):
    for run, _, lines in _iter_run_files(tables, "weights.csv"):
        split_lines = [line.partition(",") for line in reversed(lines[1:])]
        weights = {
            model: _try_parse_number(text) for model, _, text in split_lines if model
        }
        weights_valid = set(weights) == set(ENSEMBLE_MEMBERS) and all(
            weight is not None and weight >= 0 for weight in weights.values()
        )
        for model, weight in weights.items():
            yield run | {
                "model": model,
                "weight": weight,
                "file_ok": weights_valid and abs(sum(weights.values()) - 1) <= 1e-6,
            }


def failed_runs(tables):
    full_logs, error_logs, weight_files = (
        {tuple(run.values()): lines for run, _, lines in _iter_run_files(tables, kind)}
        for kind in ("full.log", "error.log", "weights.csv")
    )
    expected_runs = {
        (experiment, run)
        for experiment, last_run in full_logs | error_logs | weight_files
        for run in range(1, last_run + 1)
    }
    for key in expected_runs - full_logs.keys():
        error_matches = [
            match
            for line in error_logs.get(key, [])
            if (match := re.fullmatch(r"([A-Za-z]*Error)(?::(.*))?", line))
        ]
        error_type, message = (
            error_matches[-1].groups() if error_matches else (None, None)
        )
        yield dict(zip(("experiment", "run"), key)) | {
            "status": "failed" if key in error_logs else "missing",
            "error_type": error_type,
            "error_message": message and message.strip(" "),
        }


def model_stability(tables):
    metrics = [row for row in run_log_metrics(tables) if row["r2"] is not None]
    for (experiment, model), rows in group_rows(metrics, "experiment", "model").items():
        initial_r2, refreshed_r2 = (
            {row["run"]: row["r2"] for row in rows if row["block"] == block}
            for block in (1, 2)
        )
        mae_values = [
            row["mae"] for row in rows if row["block"] == 1 and row["mae"] is not None
        ]
        if initial_r2:
            yield {
                "experiment": experiment,
                "model": model,
                "runs": len(initial_r2),
                "mean_r2": fmean(initial_r2.values()),
                "std_r2": stdev(initial_r2.values()) if len(initial_r2) > 1 else None,
                "min_r2": min(initial_r2.values()),
                "max_r2": max(initial_r2.values()),
                "mean_mae": fmean(mae_values) if mae_values else None,
                "refreshed_runs": len(initial_r2.keys() & refreshed_r2.keys()),
                "improved_runs": sum(
                    refreshed_r2[run] > initial_r2[run]
                    for run in initial_r2.keys() & refreshed_r2.keys()
                ),
            }


def _iter_matching_files(tables, pattern: str):
    for file in tables["work_files"]:
        if match := re.fullmatch(pattern, file["path"]):
            yield match.groups(), file, re.split(r"\r?\n", file["content"])


def _iter_run_files(tables, kind: str):
    for (experiment, run), file, lines in _iter_matching_files(
        tables, rf"experiments/([^/]+)/run_(\d+)_{kind}"
    ):
        yield {"experiment": experiment, "run": int(run)}, file, lines


def _try_parse_number(text: str) -> float | None:
    try:
        return _parse_value(text, "double")
    except ValueError:
        return None


def _parse_value(text: str | None, kind: str):
    if not text or kind == "string":
        return text or None
    if kind == "timestamp":
        return datetime.fromisoformat(text).replace(tzinfo=UTC)
    value = int(text) if kind == "int" else float(text)
    if not math.isfinite(value) or (kind == "int" and abs(value) >= 2**31):
        raise ValueError(text)
    return value


def _parse_probe(line: str) -> tuple[datetime, bool] | None:
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?),(True|False)", line
    )
    try:
        return match and (_parse_value(match[1], "timestamp"), match[2] == "True")
    except ValueError:
        return None


def _split_blocks(lines: list[str]) -> list[list[str]]:
    starts = [index for index, line in enumerate(lines) if "MODEL COMPARISON" in line]
    return [lines[start:end] for start, end in zip(starts, [*starts[1:], None])]


def _parse_metrics(block: list[str]) -> dict[str, tuple]:
    matches = [
        re.fullmatch(r"(xgb|rf|gaussian|Ensemble) +R²=(\S+), MAE=(\S+) min", line)
        for line in reversed(block)
    ]
    return {
        match[1].lower(): (_try_parse_number(match[2]), _try_parse_number(match[3]))
        for match in matches
        if match
    }
