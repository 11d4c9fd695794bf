"""Keyed rows kept in folders by part, so that a put rewrites only the parts that change.

A table is a folder with one folder for each value of a part column, such as a day or a
hash of the key.  A put reads the parts that its keys fall in, writes their new rows in
full to a run folder, and only then lets Spark swap those parts.  Nothing is read from the
folder that is being written, and if a swap is interrupted, ``swap_parts`` finishes it from
the run folder.  Only one job may put rows into a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.merge import replace_by_key
from tradewind.session import written


def swap_parts(rows: DataFrame, path: str, part: str, file_format: str = "parquet", **options: str) -> None:
    """Replace the parts that ``rows`` belong to; the files of all others stay as they are.

    Rebalancing gives small parts one file each and spreads large ones over several tasks.
    """
    writer = rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**options).partitionBy(part).format(file_format).save(path)


def changed_parts(current: DataFrame, new: DataFrame, part: str, key: list[str]) -> DataFrame | None:
    """All rows of the parts that change when ``new`` rows replace those of the same part and key.

    None if every new row is there already.  Rows without a key are always added.
    """
    new = written(new, "put")
    old = current.where(F.col(part).isin(_parts(new, part))).select(*new.columns)
    differing = _parts(new.join(old, new.columns, "left_anti"), part)
    changes = F.col(part).isin(differing)
    return written(replace_by_key(old.where(changes), new.where(changes), [part, *key]), "parts") if differing else None


def _parts(rows: DataFrame, part: str) -> list[str]:
    found = [r[0] for r in rows.select(part).distinct().collect()]
    if None in found:
        raise ValueError(f"a row has no {part}")
    return found
