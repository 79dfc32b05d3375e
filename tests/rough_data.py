"""Copy a sample dataset, injecting edge-case values and key skew. All injected values are synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN
from wickline.sources.schemas import SCHEMAS

# Non-nullable columns per table. Any other column may receive edge-case values.
_NON_NULL_COLUMNS = {
    "coins": ["symbol", "alias", "name"],
    "raw_candles": ["seq", "path"],
    "stored_candles": ["seq", "path", "layer", "symbol", "timeframe"],
    "ohlcv": ["id", "coin", "timeframe", "ts"],
    "stored_files": ["path", "size_bytes"],
    "api_responses": ["response_id", "run_id", "kind", "provider", "fetched_at"],
    "quotes": ["quote_id", "provider", "pair", "quoted_at"],
    "app_users": ["id", "email"],
    "app_requests": ["request_id", "endpoint", "received_at"],
    "predictions": ["id", "coin", "timeframe", "created_at"],
    "trades": ["id", "user_id", "symbol", "side", "mode", "status", "created_at"],
    "metric_scrapes": ["instance", "scraped_at"],
}

# About a third of each table's rows get the same value in these columns, creating hot keys.
_SKEWED_COLUMNS = {
    "raw_candles": ["path"],
    "stored_candles": ["symbol", "instrument"],
    "quotes": ["pair"],
    "app_requests": ["user_id", "email"],
    "predictions": ["user_id", "coin", "created_at"],
    "trades": ["user_id"],
}
_REDELIVERED_TABLES = ("quotes", "app_requests", "metric_scrapes")

_EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        "NaN",
        "12d",
        " 3.5\t",
        "-1e2",
        'a,"b"\nc\\',
        "Ø 😀",
        "null",
        "[1]",
        '{"Data":[null,7]}',
    ],
    pa.float64(): [None, NAN, INF, -INF, 0.0, -2.5],
    pa.int64(): [None, -1, 0, 10**10, 2**62],
    pa.int32(): [None, -1, 0, 2**31 - 1],
}


def write_dirty_copy(
    source_dir: str, target_dir: Path, seed: int = 0, corruption_rate: float = 0.03
) -> str:
    """Write a dirty copy of the dataset in ``source_dir`` to ``target_dir`` and return the output path."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        hot_keys = {
            column: rng.choice(table[column].drop_null().to_pylist())
            for column in _SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_keys)
            for field in table.schema:
                if (
                    field.name not in _NON_NULL_COLUMNS[name]
                    and rng.random() < corruption_rate
                ):
                    row[field.name] = rng.choice(
                        _EDGE_CASE_VALUES.get(field.type, [None])
                    )
        if name in _REDELIVERED_TABLES:
            key_columns = (
                _NON_NULL_COLUMNS[name][:2]
                if name == "metric_scrapes"
                else _NON_NULL_COLUMNS[name][:1]
            )
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
