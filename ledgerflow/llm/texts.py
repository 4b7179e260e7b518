"""Shared steps of the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts handled at once inside a task, so that a batch of very long ones stays small.
SLICE = 256


def free_name(df: DataFrame, name: str) -> str:
    """A column name that df does not use yet."""
    while name in df.columns:
        name = f"_{name}"
    return name


def with_text_columns(df: DataFrame, text: str, work: Callable[[list], list], added: str) -> DataFrame:
    """Append columns computed from whole texts.

    ``work`` takes a list of texts (None for null) and returns one list or
    Arrow array for each column of ``added``, a schema string whose names df
    must not use. All columns of df are kept.
    """
    return with_array_columns(df, text, lambda column: work(column.to_pylist()), added)


def with_array_columns(df: DataFrame, column: str, work: Callable[[pa.Array], list], added: str) -> DataFrame:
    """As with_text_columns, for any column, which ``work`` takes as an Arrow array."""
    extra = T.StructType.fromDDL(added)
    names, place = df.columns, df.columns.index(column)

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                new = work(batch.column(place))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *[x if isinstance(x, pa.Array) else pa.array(x, kind)
                                       for x, kind in zip(new, kinds)]],
                    names=[*names, *extra.names])

    kinds = [_arrow_type(f.dataType) for f in extra]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *extra.fields]))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind])
    return {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo the number of folds (a null id counts as '')."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, or all where there are fewer, and each label's share taken.

    Rows are chosen by a hash of doc_id, so the same rows give the same sample.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    taken = {value: min(1.0, per_label / n) for value, n in counts.items()}
    if not taken:
        return rows.limit(0), taken
    share = F.create_map(*[F.lit(x) for pair in taken.items() for x in pair])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(2 ** 32)) / 2 ** 32
    return rows.filter(draw < share[F.col(label)]), taken
