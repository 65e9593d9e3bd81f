"""Edge-case input tables: extra nulls, duplicates, skewed keys and unusual rows, within each table's constraints.

All bodies, names and log lines in this module are synthetic, and many are intentionally malformed.
"""

import random
from decimal import Decimal

from railtide.sources.schemas import TABLE_SCHEMAS
from tests.support import at

NON_NULLABLE_COLUMNS = {
    "board_polls": {
        "poll_id",
        "cycle_id",
        "station_name",
        "api",
        "fetched_at",
        "landed_at",
    },
    "real_delays": {"id"},
    "stations": {"id", "name"},
    "station_records": {"record_id"},
    "station_replies": {"reply_id", "asked_name", "api", "fetched_at"},
    "name_fixes": {"fix_id", "api_name", "correct_name"},
    "training_rows": {"row_id", "batch_id"},
    "holdout_scores": {"sample_id", "run_id", "split_name"},
    "journey_requests": {"request_id", "requested_at"},
}
SKEWED_COLUMNS = {
    "board_polls": ["cycle_id", "station_name", "fetched_at"],
    "real_delays": ["station_id", "api_timestamp"],
    "station_records": ["name", "eva"],
    "training_rows": ["batch_id", "delay_minutes"],
    "holdout_scores": ["run_id"],
    "journey_requests": ["station_name"],
}
AT_LEAST_ONCE_TABLES = ("board_polls", "station_replies", "journey_requests")

JSON_BOARDS = [
    '[1, null, "x", [], {"delay": 60, "tripId": ""}, {"delay": -30, "tripId": 7, "line": "RX 1"}]',
    '[{"delay": 90.5}, {"delay": "60"}, {"delay": true}, {"delayInMinutes": 2.675}, {"delayInMinutes": "2"}]',
    '[{"delay": null, "delayInMinutes": -4}, {"delay": 60.0}, {"delay": 599999}, {"delay": 600000}, {}]',
    '[{"delay": -61, "when": "2025-03-03T23:59:59-11:00", "direction": "K\\u00d6LN", "line": {"name": ""}}]',
    '[{"when": 5, "direction": 5}, {"when": "2025-03-03"}, {"when": "2024-02-29T16:00:00Z", "direction": "Cologne"}]',
    '[{"delay": 1e30}, {"when": "2025-02-29T08:00:00"}, {"when": "2025-03-03T24:00:00"}]',
    '[{"delay": "late"}]',
    '{"departures": {"delay": 60}}',
    '{"departures": null}',
    '{"Departures": [{"delay": 60}]}',
    '[{"delay": 60}] and more',
    '[{"delay": 60}],[{"delay": 120}]',
    '[{"delay": 60}]]',
    "[{'delay': 60}]",
    '"[{\\"delay\\": 60}]"',
    "null",
    "12",
    " ",
]
XML_BOARDS = [
    '<t><a><b><ar tl="-30"/></b></a><ar tl="600"/></t>',
    '<t><!-- <ar tl="60"/> --><![CDATA[<ar tl="120"/>]]><?note <ar tl="1"/> ?><ar tl=\'180\'></ar></t>',
    '<t><area tl="60"/><ar xtl="60" l=\' tl="120" >\'/><ar tl=""/><ar\n tl = "&#50;40"/></t>',
    '<?xml version="1.0"?>\n<t><t><ar tl="1.5"/></t><ar tl="60"/></t>\n<!-- done -->\n',
    '<t><ar tl="60"/></t> and more',
    '<t><ar tl="60"/></t><t></t>',
    '<t><ar tl="60"/>&unknown;</t>',
    '<t><ar tl="60" tl="120"/></t>',
    '<ar tl="60"/>',
    "<t>just text</t>",
    "",
]
REPLIES = [
    (
        "v6",
        '[{"id": "1", "name": " Padded, \\"quoted\\"\\nname ", "location": {"latitude": 48}}]',
    ),
    ("v6", '[{"name": ""}]'),
    ("v6", "[{}]"),
    ("v6", '{"id": "1", "name": "Not a list"}'),
    ("v6", '[{"id": "1", "name": "Wrongdorf Hbf"}] and more'),
    ("v6", '[{"id": "2", "name": "Wrongdorf Hbf"}]'),
    ("v6", '[{"id": "3", "name": "Near Wrongdorf"}]'),
    (
        "iris",
        '<r><a><station name=" A &amp; B &#246; " eva="007"/></a><station name="Second"/></r>',
    ),
    ("iris", '<r><station/><station name="Second"/></r>'),
    ("iris", '<r><station name="" ds100="a>b">text<x/></station></r>'),
    ("iris", '<station name="Root only"/>'),
    ("iris", '<station name="Root"><station name="Inner"/></station>'),
    ("relay", '[{"id": "4", "name": "Other service"}]'),
]
WORK_FILES = {
    "raw/training_data_odd.csv": (
        "source,delay_minutes,timestamp,time_of_day\r\n"
        '" Real, ""checked"" ",1e1,2025-03-03T08:00:00,7\r\n'
        "real,-0.0,2025-03-03T08:00:00.5,+7\r\n"
        "real,0.0,2025-03-03T08:00:00.500000,7\r\n"
        '"",,,\r\n   \r\n'
        "real,NaN,,1\r\nreal,1e999,,1\r\nreal,1d,,1\r\nreal,1,,1.0\r\nreal,1,,99999999999\r\n"
        "real,1,2025-02-30T08:00:00,1\r\nreal,1,2025,1\r\nreal,1,\r\nreal,1,,1,"
    ),
    "raw/training_data_empty.csv": "",
    "raw/other.csv": "source\nreal\n",
    "experiments/odd/run_1_full.log": "",
    "experiments/odd/run_2_full.log": (
        "xgb R²=0.9, MAE=9 min\r\nMODEL COMPARISON\r\nrf  R²=-1e-2, MAE=nan min\r\nrf  R²=0.5, MAE=1 min\r\n"
        " xgb R²=0.8, MAE=8 min\r\nensemble R²=0.7, MAE=7 min\r\nEnsemble R²=0.3, MAE=3 min\r\n"
        "Saved weights: {'rf': 1e-05, 'xgb': oops}\r\nSaved weights: {'gaussian': 1.0}\r\n"
        "MODEL COMPARISON, MODEL COMPARISON\r\nxgb R²=0.1, MAE=1 min\r\nrf R²=0.2, MAE=2 min\r\n"
        "SAMPLE PREDICTIONS: 1 min\r\n a: b : -1.5 min\r\n \r\nc: nan min\r\n: 2 min\r\n\r\nlate: 3 min\r\n"
    ),
    "experiments/odd/run_6_full.log": "MODEL COMPARISON\nEnsemble R²=0.3, MAE=2 min",
    "experiments/odd/run_6_error.log": "ValueError: overtaken by the full log",
    "experiments/odd/run_7_error.log": "KeyError: a\r\nOSError:  b: c \r\n  IndentedError: d\r\nErrors: e\r\n",
    "experiments/odd/run_8_error.log": "Error:",
    "experiments/odd/run_9_error.log": "",
    "experiments/odd/run_10_full.log": "MODEL COMPARISON\nEnsemble R²=0.19, MAE=2 min\n",
    "experiments/odd/run_11_weights.csv": "xgb,9\r\nxgb,5e-1\r\n\r\n,3\r\nrf,0\r\nxgb,1\r\ngaussian,0.5\r\n",
    "experiments/odd/run_12_weights.csv": ",0\nxgb,1.5\nrf,-0.5\ngaussian,0\n",
    "experiments/odd/run_13_weights.csv": ",0\nXGB,one\n",
    "experiments/odd/deeper/run_99_full.log": "MODEL COMPARISON\n",
    "experiments/hopeless/run_1_full.log": "MODEL COMPARISON\nEnsemble R²=0.0, MAE=2 min\n",
    "probes/silent/api_connection_log.csv": "",
    "probes/odd/api_connection_log.csv": (
        "2025-03-03 08:00:03,True\r\n2025-03-03 08:00:03.000,False\r\n2025-03-03 08:00:01.5,False\r\n\r\n"
        "2025-03-03 08:00:01.500000,False\r\n2025-03-03 08:00:02,False\r\n2025-02-30 08:00:00,True\r\n"
        "2025-03-03 24:00:00,True\r\n2025-03-03 08:00:04,true\r\n2025-03-03T08:00:04,True\r\n"
    ),
}


def build_edge_case_tables(base_tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        name: _perturb_rows(name, base_tables[name], rng) for name in TABLE_SCHEMAS
    }
    for name, rows in _build_edge_case_rows().items():
        tables[name] += rows
    for name in AT_LEAST_ONCE_TABLES:
        rows = tables[name]
        rows += rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _perturb_rows(table: str, base_rows: list[dict], rng: random.Random) -> list[dict]:
    rows = [dict(row) for row in base_rows]
    if table in AT_LEAST_ONCE_TABLES:
        id_column = next(iter(TABLE_SCHEMAS[table]))
        rows = list({row[id_column]: row for row in rows}.values())
    nullable = [
        name
        for name in TABLE_SCHEMAS[table]
        if name not in NON_NULLABLE_COLUMNS.get(table, TABLE_SCHEMAS[table])
    ]
    for row in rows:
        row.update(
            {
                name: base_rows[0][name]
                for name in SKEWED_COLUMNS.get(table, [])
                if rng.random() < 1 / 3
            }
        )
        row.update({name: None for name in nullable if rng.random() < 0.05})
    return rows


def _build_edge_case_rows() -> dict[str, list[dict]]:
    first_id = 2**40
    bodies = [("v6", body) for body in JSON_BOARDS] + [
        ("iris", body) for body in XML_BOARDS
    ]
    names = [f"Odd {index}" for index in range(len(bodies))]
    polls = [(name, api, body) for name, (api, body) in zip(names, bodies)] + [
        ("x" * 101, "vbb", "[{}]")
    ]
    values = {
        "board_polls": [
            (-1, name, api, at(0), at(300), 200, body) for name, api, body in polls
        ],
        "stations": [
            (name, None, None, Decimal("-48.1"), Decimal("-170.5")) for name in names
        ],
        "station_replies": [
            (name, api, at(0), 200, body) for name, (api, body) in zip(names, REPLIES)
        ],
        "name_fixes": [
            ("Wrong", "Odd 5", "By fragment"),
            ("Wrongdorf Hbf", None, "By whole name"),
            ("Wrongdorf Hbf", None, "By a later rule"),
            ("wrong", "Odd 6", "By the wrong case"),
            ("dorf", "Odd 6", "Wrongdorf Hbf"),
            ("Near", "Odd 6", "By a later fragment"),
        ],
        "station_records": [
            ("Nowhere", "kölnau", None, None, 48.0, None, at(0)),
            ("😀" * 100, "Kölnau", "", "", 0.0, None, None),
            ("😀" * 101, " Kölnau", "0123456789x", "ABCDEF", 100.0, -1000.0, at(0)),
            (
                'KÖLNAU, "OBERHARNSEL" ',
                "",
                "0123456789",
                "ABCDE",
                95.123456785,
                999.0,
                at(0),
            ),
        ],
        "training_rows": [
            (1, 9999.994, -1, -1, 2, 0, -9999.996, "x" * 21, None),
            (1, 50.0, 1, 1, 0, 0, 0.0, " real", None),
            (1, 50.0, 1, 1, 0, 0, -0.0, " real", None),
        ],
        "holdout_scores": [
            (-1, "validation", 0.1, 0.1, 0.2, 0.1),
            (-1, "validation", 0.1, 0.1, 0.2, 0.1),
            (-1, "validation", 0.1, 0.1, 0.2, 0.1),
            (-1, "test", 0.7, 0.7, 0.9, 0.7),
            (-2, "test", 3.0, -9.0, -8.0, -7.0),
            (-2, "Test", 3.0, 1.0, 1.0, 1.0),
        ],
    }
    rows = {
        table: [
            dict(zip(TABLE_SCHEMAS[table], (first_id + index, *row)))
            for index, row in enumerate(table_rows)
        ]
        for table, table_rows in values.items()
    }
    rows["work_files"] = [
        {"path": path, "modified_at": at(0), "content": text}
        for path, text in WORK_FILES.items()
    ]
    return rows
