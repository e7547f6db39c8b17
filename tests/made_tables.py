"""Small edge-case versions of the standard tables. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

_NON_ASCII = ["\u00e9", "e\u0301", "\uff5e", "\U0001f600"]
_PRODUCTS = [
    "9",
    "10",
    "010",
    "12",
    "123",
    "POST",
    "post",
    "POST ",
    *_NON_ASCII,
    "",
    None,
]
_CUSTOMERS = [345, 45, 0, -7, 2**63 - 1, -(2**63), None, *range(100, 125)]
_COUNTRIES = ["Talvia"] * 5 + [
    "talvia",
    "Talvia ",
    "all",
    "",
    None,
    "a/b=c%",
    "Gr\u00fcn",
    "Gru\u0308n",
    "..",
]
_EDGE_CASE_DATES = [
    None,
    "2024-02-30 10:00:00",
    "2024-03-01",
    "2024-3-01 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
    " 2024-03-01 10:00:00",
    "0000-00-00 00:00:00",
    "2018-11-04 00:30:00",
]
_EDGE_CASE_TRANSACTION_LINES = [
    "",
    ",,,,,,,",
    ",,,1,,,,",
    "id,product,text,quantity,date,price,customer,country",
    '1,9,"unclosed, 2 ,d,p,+007,Talvia',
    "1,9,x,2,d,p,7,Talvia,extra",
    "1;9;x;2;d;p;7;Talvia",
    "1,9,x,1.5,d,p,7,Talvia",
    "1,9,x,\t1,d,p,7,Talvia",
    "1,9,x,\u0661,d,p,7,Talvia",
    "1,9,x,1\u2028,d,p,7,Talvia",
    "1,9,x,1,d,p, ,Talvia",
    "1,9,x,1,d,p,9223372036854775808,Talvia",
    "1,new,x,0000000000000000000000001,d,p,-9223372036854775808,Talvia",
]
_INVALID_NUMBERS = [
    "",
    "NaN",
    "-inf",
    "1e999",
    "1.5d",
    "0x1p3",
    "1_0",
    "1 2",
    ".",
    "1e",
    "\t1",
]
_EDGE_CASE_NUMBERS = [*_INVALID_NUMBERS, " +1. ", "-.5E+1", "1e-999"]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of a standard table."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    for name, rows in {
        **_make_retail_tables(rng),
        **_make_geometry_tables(rng),
        **_make_order_tables(rng),
    }.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _add_unique_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique id to each row. Ids are shuffled, non-contiguous, and include negatives and the int64 limits."""
    ids = [*rng.sample(range(-500, 20_000), len(rows) - 2), 2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _make_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_transaction() -> tuple:
        day = rng.choice([*range(62), *range(91, 120)])
        sold_at = datetime(2023, 12, 1) + timedelta(days=day, hours=rng.randrange(24))
        return (
            rng.choice([None, *map(str, range(40))]),
            rng.choice(_PRODUCTS + [f"P{number}" for number in range(15)]),
            rng.choice(["mug", "Mug", '"mug', None]),
            rng.choice([1, 1, 2, 5, 0, -1, -5, None, 2**63 - 1]),
            rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.1 else str(sold_at),
            rng.choice(["1.5", "n/a", None]),
            rng.choice(_CUSTOMERS),
            rng.choice(_COUNTRIES),
            sold_at
            + timedelta(
                hours=rng.choice([-500, 0, 48, 48, 900]),
                microseconds=rng.choice([0, 0, 1]),
            ),
        )

    rows = [make_transaction() for _ in range(900)]
    rows += rows[:40] + [(*row[:8], row[8] + timedelta(days=1)) for row in rows[40:80]]
    texts = [
        ",".join(
            "" if field is None else str(field) for field in make_transaction()[:8]
        )
        for _ in range(300)
    ]
    lines = [
        (rng.choice(["a.csv", "A.csv", "b.csv"]), text)
        for text in texts + 2 * _EDGE_CASE_TRANSACTION_LINES
    ]
    lines += [("clean.csv", "1,9,x,2,d,p,7,Talvia")] * 3
    ingested_lines = [
        (*line, datetime(2024, 12, 1) - timedelta(seconds=index == 0))
        for index, line in enumerate(lines)
    ]
    return {
        "retail_rows": rows,
        "retail_text": _add_unique_ids(rng, ingested_lines + ingested_lines[:30]),
    }


def _make_point_cloud(
    rng: random.Random, n: int, dim: int, step: float, spacing: float
) -> list[list[float]]:
    """Generate lattice clusters to force distance ties, plus outliers, signed zeros and a heavily duplicated point."""
    centers = [[spacing * rng.randrange(-3, 4) for _ in range(dim)] for _ in range(12)]
    points = [
        [value + step * rng.randrange(-6, 7) for value in rng.choice(centers)]
        for _ in range(2 * n // 3)
    ]
    points += [points[0]] * (n // 3) + [[0.0] * dim, [-0.0] * dim, [3e12] * dim]
    points += [[spacing * rng.randrange(-30, 30) for _ in range(dim)] for _ in range(8)]
    rng.shuffle(points)
    return points


def _make_invalid_coords(dim: int) -> list:
    padding = [1.0] * (dim - 1)
    return [
        None,
        [],
        padding,
        [1.0] * (dim + 1),
        [None, *padding],
        [NAN, *padding],
        [*padding, INF],
        [-INF, *padding],
        [NAN, None, *padding[1:]],
    ]


def _make_point_lines(rng: random.Random, points: list[list[float]]) -> list[tuple]:
    padding = ",1" * (len(points[0]) - 1)
    texts = [",".join(map(repr, point)) for point in points] + [
        number + padding for number in _EDGE_CASE_NUMBERS
    ]
    texts += [
        "",
        "1",
        "1,2,3",
        "x,y",
        "1;2",
        "9" * 400 + padding,
        ",".join(["1.25"] * 5000),
    ]
    lines = [(rng.choice(["big.csv"] * 6 + ["small.csv"]), text) for text in texts]
    return _add_unique_ids(rng, [*lines, ("junk.csv", "no point")])


def _make_geometry_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pickups = _make_point_cloud(rng, 700, 2, 2**-9, 0.25)
    features = _make_point_cloud(rng, 900, 7, 0.5, 40)
    weighted_points = _make_point_cloud(rng, 600, 3, 0.5, 250)
    timestamps = [None] + [
        datetime(2024, 1, 1) + timedelta(hours=7 * step) for step in range(40)
    ]
    plans = {
        "current": pickups[1:7] + [pickups[1], None],
        "proposed": pickups[10:22] + [pickups[10], [500.0, 500.0], [NAN, 0.0]],
        "stands": pickups[100:220] + _make_invalid_coords(2),
        "single": pickups[:1],
        "unusable": [[]],
    }
    weights = [1] * 40 + [2, 3, 19] * 9 + [None, 0, -4, 2**40]
    radii = [0.0, 0.0, 0.5, 1.5, 2.5, 40.0, 1e-12, 1e6, None, NAN, INF, -1.0]
    probes = [
        [value + rng.choice([0, 0, 0.5, 30]) for value in point]
        for point in weighted_points[:80]
    ] + _make_invalid_coords(3)
    return {
        "pickups": _add_unique_ids(
            rng,
            [
                (
                    coords,
                    rng.choice(["F1"] * 5 + ["f1", "F1 ", "", None]),
                    rng.choice(timestamps),
                )
                for coords in pickups + _make_invalid_coords(2)
            ]
            + [
                ([1.0, 1.0], "lone", None),
                ([2.0, 2.0], "twins", None),
                ([2.0, 2.0], "twins", None),
            ],
        ),
        "feature_points": _add_unique_ids(
            rng, [(coords,) for coords in features + _make_invalid_coords(7)]
        ),
        "weighted_points": _add_unique_ids(
            rng,
            [
                (coords, rng.choice(weights), rng.choice([-1] * 9 + [*range(40)]))
                for coords in weighted_points + _make_invalid_coords(3)
            ]
            + [([1.0, 2.0, 3.0], 9, 2**62)],
        ),
        "probe_points": _add_unique_ids(
            rng, [(coords, rng.choice(radii)) for coords in probes]
        ),
        "center_plans": [
            (name, 3 * rank, coords)
            for name, sites in plans.items()
            for rank, coords in enumerate(sites)
        ][::-1],
        "embeddings": _add_unique_ids(
            rng,
            [
                (vector,)
                for vector in _make_point_cloud(rng, 60, 64, 0.1, 1)
                + _make_invalid_coords(64)
            ],
        ),
        "pickup_text": _make_point_lines(
            rng, _make_point_cloud(rng, 500, 2, 2**-9, 0.25)
        ),
        "vector_text": _make_point_lines(
            rng, features[:400] + _make_point_cloud(rng, 400, 7, 0.5, 40)
        ),
    }


def _make_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    quantities = [1.0, 2.0, 0.5, 0.0, -1.0, NAN, None]
    flags = ["R", "r", "N", None]
    return {
        "nation": [(7, "NATION_7"), (8, "nation_7")],
        "customer": [(key, rng.choice([7, 7, 8, None])) for key in range(12)],
        "orders": [(key, rng.choice([None, *range(15)])) for key in range(40)],
        "lineitem": [
            (
                rng.randrange(45),
                rng.choice([None, *range(9)]),
                rng.choice(quantities),
                rng.choice(flags),
            )
            for _ in range(300)
        ],
    }
