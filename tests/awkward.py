"""Small input tables that cover edge cases: hot keys, duplicates, nulls, extreme values and unusual strings.

All rows, including the deliberately malformed export lines, are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from parcelcast.schema import ATTRIBUTES, FORM_CHOICES, FORM_RANGES, SHIPMENT_COLUMNS
from tests.support import FORM_DEFAULTS, HEADER, add_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " Road",
    "LOW",
    "élevée",
    "Ａ",
    "📦",
    'it\'s \\ "quoted", too',
    "note " * 900,
]
EDGE_CASE_NUMBERS = [None, None, 0, 0, -1, -1, -300, 70_000]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.5,
    1.5,
    -0.0,
    0.0,
    0.5,
    0.6,
    0.7,
    0.8,
    1.0,
]
EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    "﻿900,A,Ship,4,3,200,3,low,M,10,3000,1",
    "901,A,Ship,4,3,200,3,low,M,10,3000",
    "902,A,Ship,4,3,200,3,low,M,10,3000,1,",
    '903,"A,Ship,4,3,200,3,low,M,10,3000,1',
    '904,A"B,Ship,4,3,200,3,low,M,10,3000,1',
    '905,"A"B,Ship,4,3,200,3,low,M,10,3000,1',
    '906,"""","a ""b"", c","4","",200.99,-1.5,"",M,10,3000,"0.9"',
    "907,A,Ship,4,3, 200,3,low,M,10,3000,1",
    "908,A,Ship,4,3,200.,3,low,M,10,3000,1",
    "909,A,Ship,4,3,２００,3,low,M,10,3000,1",
    "910,A,Ship,4,3,1234567890123456789,3,low,M,10,3000,1",
    "911,A,Ship,4,3,200,3,low,M,10,3000,999999999999999999",
    "912,A,Ship,4,3,200,3,low,M,10,3000,1\r",
    "913,A,Ship,4,3,+200,3,low,M,10,3e3,-0",
    '"",A,Ship,4,3,200,3,low,M,10,3000,2',
    "-999999999999999999,,,,,,,,,,,",
    '914,A,"' + 'x"",' * 5000 + '",4,3,200,3,low,M,10,3000,-0.5',
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    shipments = _shipments(rng)
    return add_rows(
        folder,
        shipments=shipments,
        shipment_file_lines=_export_lines(rng, shipments),
        scoring_requests=_requests(rng, shipments),
        model_scores=_scores(rng, shipments),
        **saved_artifacts(),
    )


def saved_artifacts() -> dict[str, list[dict]]:
    """Build model artifacts with an unbalanced tree, a single-leaf tree and a split on a feature requests never set."""
    nodes = [
        (0, 0, "discount", 0.0, 5, 2, 0.0, 9.0),
        (0, 5, "leaf", 0.0, -1, -1, -0.4, 0.0),
        (0, 2, "cost_to_weight", 0.1, 1, 7, 0.0, 4.0),
        (0, 1, "leaf", 0.0, -1, -1, 0.3, 0.0),
        (0, 7, "leaf", 0.0, -1, -1, 1.4, 0.0),
        (3, 0, "leaf", 0.0, -1, -1, 0.2, 0.0),
        (8, 0, "block_e", 0.5, 1, 2, 0.0, 4.0),
        (8, 1, "leaf", 0.0, -1, -1, 0.1, 0.0),
        (8, 2, "leaf", 0.0, -1, -1, -9.0, 0.0),
    ]
    node_fields = (
        "tree_no",
        "node_no",
        "feature",
        "split_at",
        "yes_node",
        "no_node",
        "leaf_value",
        "gain",
    )
    codes = [
        ("importance", "low", 4),
        ("importance", "high", 0),
        ("gender", "M", 1),
        ("gender", "F", 0),
    ]
    inputs = {"cost_to_weight": 7, "block_e": 2, "discount": 0, "importance_code": 3}
    return {
        "saved_encoders": [
            dict(zip(("column_name", "category", "code"), entry, strict=True))
            for entry in codes
        ],
        "saved_scaler": [
            {
                "column_name": name,
                "center": float(FORM_DEFAULTS[name]),
                "spread": FORM_DEFAULTS[name] - low,
            }
            for name, (low, _) in FORM_RANGES.items()
        ],
        "saved_model_inputs": [
            {"feature": name, "input_no": index} for name, index in inputs.items()
        ],
        "saved_model_nodes": [
            {
                "node_key": f"{node[0]}-{node[1]}",
                **dict(zip(node_fields, node, strict=True)),
            }
            for node in nodes
        ],
    }


def random_attributes(rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        return dict(FORM_DEFAULTS)
    attributes = {name: rng.choice(choices) for name, choices in FORM_CHOICES.items()}
    for name, bounds in FORM_RANGES.items():
        attributes[name] = (
            rng.choice(bounds) if rng.random() < 0.25 else rng.randint(*bounds)
        )
    for name in ATTRIBUTES:
        if rng.random() < 0.06:
            attributes[name] = rng.choice(
                EDGE_CASE_TEXTS if name in FORM_CHOICES else EDGE_CASE_NUMBERS
            )
    return attributes


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(
        [
            None,
            *(datetime(2025, 3, 1) + timedelta(hours=8 * step) for step in range(12)),
        ]
    )


def with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _shipments(rng: random.Random) -> list[dict]:
    ids = [0, -5, 10**12, *range(1, 300)]
    labels = [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, None, 7]
    return with_duplicates(
        rng,
        [
            {"id": id, **random_attributes(rng), "label": rng.choice(labels)}
            for id in ids
        ],
    )


def _export_lines(rng: random.Random, shipments: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else "" if value is None else str(value)
        )

    lines = []
    for file_name in ("b.csv", "a.csv", "é.csv"):
        corrections = [
            {"id": id, **random_attributes(rng), "label": 1}
            for id in [1, 1, 2, 400, 401] * 4
        ]
        records = [
            ",".join(format_field(row[name]) for name in SHIPMENT_COLUMNS)
            for row in shipments[:40] + corrections
        ]
        for line_no, text in enumerate([HEADER, *records, *EDGE_CASE_LINES], start=1):
            lines.append(
                {"file_name": file_name, "line_no": line_no, "line_text": text}
            )
    return rng.sample(lines, len(lines))


def _requests(rng: random.Random, shipments: list[dict]) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "submitted_at": _random_timestamp(rng),
            "shipment_id": rng.choice(
                [0, None, 10**15, *(rng.choice(shipments)["id"] for _ in range(5))]
            ),
            **random_attributes(rng),
        }
        for request_id in range(250)
    ]
    requests[-1] |= {
        "cost": 2**63 - 1,
        "weight_g": 2**63 - 1,
        "prior_purchases": 2**63 - 1,
    }
    return with_duplicates(rng, requests)


def _scores(rng: random.Random, shipments: list[dict]) -> list[dict]:
    scores = []
    for model in [
        "fine",
        "fine",
        "Fine",
        "coarse",
        "constant",
        "one label",
        'ü,"named"',
    ] * 90:
        label = (
            1 if model == "one label" else rng.choice([0, 0, 0, 1, 1, 1, 1, None, 2])
        )
        margin = rng.gauss(label or -1, 1.5)
        probability = round(1 / (1 + math.exp(-margin)), 1 if model == "coarse" else 12)
        if model == "constant":
            probability, margin = 0.7, 0.0
        elif rng.random() < 0.15:
            probability = rng.choice(EDGE_CASE_SCORES)
            margin = rng.choice(EDGE_CASE_SCORES)
        scores.append(
            {
                "shipment_id": rng.choice(
                    [10**15, *(rng.choice(shipments)["id"] for _ in range(9))]
                ),
                "model": model,
                "fold": rng.choice([None, 0, 1, 2]),
                "label": label,
                "probability": probability,
                "margin": margin,
                "scored_at": _random_timestamp(rng),
            }
        )
    return with_duplicates(rng, scores)
