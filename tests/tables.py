"""Input tables for tests. All rows, including the malformed CSV lines, are synthetic."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bandcast.schema import (
    HISTORY_RECORD_SCHEMA,
    HIERARCHY_LEVELS,
    PRICES,
    SCORING_RECORD_SCHEMA,
    WEATHER,
)
from bandcast.sources.tables import TABLE_SCHEMAS

HOT_PRODUCT_ID = 0
START_DATE = date(2024, 2, 20)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the named table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_product_series(
    product_id: int, bands: list[tuple], start: date = START_DATE, **columns
) -> list[dict]:
    """Build rows for one product on consecutive days, one per price band."""
    return [
        {
            "line_no": product_id * 1_000 + offset,
            "product_id": product_id,
            "dt": start + timedelta(days=offset),
            **dict(zip(PRICES, band)),
            **columns,
        }
        for offset, band in enumerate(bands)
    ]


def make_edge_case_tables(n_rows: int = 18_000) -> dict[str, list[dict]]:
    """Build tables with missing values, duplicates and invalid bands.

    The data is skewed: one product has a third of the rows.
    """
    rng = random.Random(7)
    history = _make_panel(rng, n_rows, range(-3, 70), START_DATE, n_days=150)
    for product_id in range(900, 908):
        history += make_product_series(
            product_id, [(1.0, 1.5)] * (product_id - 899), date(2024, 5, 7)
        )
    scoring = _make_panel(rng, 400, range(40, 100), date(2024, 7, 17), n_days=30)
    return {
        "price_history": history,
        "scoring_rows": scoring
        + [{"line_no": 10**12 + n, "product_id": n} for n in (900, 901)],
        "history_csv": _make_csv_lines(rng, history[:900], HISTORY_RECORD_SCHEMA.names),
        "scoring_csv": _make_csv_lines(rng, scoring, SCORING_RECORD_SCHEMA.names),
        "run_bands": _make_run_bands(rng, history),
        "tree_nodes": _make_tree_nodes(rng),
    }


def _make_panel(
    rng: random.Random, n_rows: int, product_ids: range, start: date, n_days: int
) -> list:
    rows = []
    for line_no in rng.sample(range(3 * n_rows), n_rows):
        is_hot = rng.random() < 1 / 3
        product_id = HOT_PRODUCT_ID if is_hot else rng.choice(product_ids)
        day = start + timedelta(
            days=20 if is_hot and line_no % 2 else rng.randrange(n_days)
        )
        low = (
            1.0
            if product_id == 5
            else round(0.6 + product_id % 17 / 10 + rng.gauss(0, 0.03), 3)
        )
        width = rng.choice([0.0, -0.1, *[round(rng.uniform(0.1, 0.3), 3)] * 12])
        row = {
            "dt": day,
            "price_p05": -low if product_id == 9 or rng.random() < 0.01 else low,
            "price_p95": 1.1 if product_id == 5 else low + width,
            "n_stores": rng.choice(
                [-1.0, -1.5, -0.0, 0.0, *[rng.uniform(-0.9, 3)] * 9]
            ),
            "activity_flag": rng.randrange(2),
            "holiday_flag": int(day.weekday() > 4),
            **{name: round(rng.gauss(0.2, 0.8), 1) for name in WEATHER},
            **{
                level: product_id // (16 >> depth)
                for depth, level in enumerate(HIERARCHY_LEVELS)
            },
            "dow": day.weekday(),
            "day_of_month": day.day,
            "week_of_year": day.isocalendar().week,
            "month": day.month if rng.random() < 0.99 else 12,
        }
        rows.append(
            {
                "line_no": line_no,
                "product_id": product_id,
                **_inject_missing_values(rng, row),
            }
        )
    return rows


def _inject_missing_values(rng: random.Random, row: dict) -> dict:
    def pick_missing_value(value: object) -> float | None:
        missing_values = [None, math.nan, math.inf, -math.inf]
        return rng.choice(missing_values) if type(value) is float else None

    return {
        name: pick_missing_value(value) if rng.random() < 0.04 else value
        for name, value in row.items()
    }


def _make_csv_lines(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    edge_case_fields = [
        *(
            "NA",
            "N/A",
            "null",
            "NULL",
            "na",
            '""',
            '" NaN "',
            "+7",
            "007",
            "1.",
            ".5",
            "1e3",
        ),
        *(
            "1e999",
            "1d",
            "0x1F",
            "٣",
            "−1",
            '"0,75"',
            '"a""b"',
            '"open',
            ' "1"',
            "1\t",
            "1 2",
        ),
        *("2024-02-30", "2024-2-3", "0000-01-01", "03.02.2024", "3000000000", "9" * 19),
    ]
    lines = []
    for row in rows:
        fields = ["" if row[name] is None else str(row[name]) for name in columns]
        fields = [rng.choice([f'"{f}"', f" {f} ", *[f] * 20]) for f in fields]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
        record = ",".join(fields)
        malformed = [
            "",
            " ",
            ",".join(columns),
            record + ",",
            record.partition(",")[2],
            '"x",' * 9_000,
        ]
        lines.append(rng.choice(malformed) if rng.random() < 0.05 else record)
    lines[0] = ",".join(columns)
    return [
        {
            "line_no": 2 * index,
            "file_name": f"part_{index // 150}.csv",
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]


def _make_run_bands(rng: random.Random, history: list[dict]) -> list[dict]:
    bands = [{"line_no": -1, "run_id": 99, "pred_p05": 1.0, "pred_p95": 1.2}]
    for run_id in (1, 2, 10):
        for row in rng.sample(history, 400):
            low = round(
                0.6 + row["product_id"] % 17 / 10 + rng.gauss(0.01 * run_id, 0.05), 4
            )
            high = low + rng.gauss(0.2, 0.1)
            bounds = {"pred_p05": rng.choice([-low, *[low] * 20]), "pred_p95": high}
            bands.append(
                {
                    "line_no": row["line_no"],
                    "run_id": run_id,
                    **_inject_missing_values(rng, bounds),
                }
            )
    return bands + rng.sample(bands, 50) + [bands[1]] * 600


def _make_tree_nodes(rng: random.Random) -> list[dict]:
    """Build trees ranging from a single leaf to skewed and random trees with over 64 leaves."""
    unknown_features = ["no_such_input", "price_p05_last", "is_cold_start"]
    features = [
        "price_p05_lag1",
        "price_p95_lag1",
        "dow_sin",
        "holiday_flag",
        *WEATHER,
        *unknown_features,
    ]
    nodes = []

    def build_subtree(
        tree_key: dict, n_leaves: int, is_skewed: bool, is_root: bool = False
    ) -> int:
        node = {"node_id": 7 * len(nodes) - 20, "is_root": is_root, **tree_key}
        nodes.append(node)
        if n_leaves == 1:
            node["leaf_value"] = rng.uniform(-0.2, 0.6)
        else:
            n_left = 1 if is_skewed else rng.randrange(1, n_leaves)
            node["feature"] = rng.choice(features)
            node["threshold"] = round(rng.gauss(-1.5 if is_skewed else 0.4, 0.5), 1)
            node["missing_left"] = not is_skewed and rng.random() < 0.5
            node["left_id"] = build_subtree(tree_key, n_left, is_skewed)
            node["right_id"] = build_subtree(tree_key, n_leaves - n_left, is_skewed)
        return node["node_id"]

    for bound in PRICES:
        for tree_no, n_leaves in enumerate([1, 2, 64, 70, 200]):
            build_subtree(
                {"bound_name": bound, "tree_no": tree_no},
                n_leaves,
                n_leaves == 70,
                is_root=True,
            )
    return nodes
