"""What the text operators share: document rows, stored intermediates, slots."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rechargewatch.llm.blocks import Block, blocks
from rechargewatch.session import run_folder


#: Bytes of text measured in one go; a quarter of a usual block takes less memory and no more time.
MEASURED_BYTES = 1 << 18


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as an empty one.

    Dropping every other column first keeps the scan narrow and means that no
    name of the caller's table can clash with a column an operator adds.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's text modulo ``modulus`` (0 for a null id); splits rows for learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor later costs a read, not the whole job.
    """
    spark = frame.sparkSession
    path = run_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def measured(
    frame: DataFrame,
    measure: Callable[[Block], list],
    fields: str,
    keep: list[str],
    text_col: str = "text",
) -> DataFrame:
    """Columns ``keep`` of ``frame`` and what ``measure`` returns for each block of texts.

    ``fields`` is the DDL of the new columns; ``measure`` gives one array or
    list for each.  A null text is measured as an empty one.  Runs inside the
    scan's own tasks: no row is moved and no batch is larger than a block.  A
    text that is kept goes to the worker once, as texts fill most of its memory.
    """
    places = [frame.columns.index(c) for c in keep]
    text_at = keep.index(text_col) if text_col in keep else len(keep)
    picked = frame.select(*[frame[c] for c in keep], *([] if text_at < len(keep) else [frame[text_col].alias("measured text")]))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([frame.schema.fields[i] for i in places] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(pc.fill_null(batch.column(text_at), ""), MEASURED_BYTES):
                kept = [batch.column(i).slice(block.first, len(block)) for i in range(len(places))]
                new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(measure(block), types, strict=True)]
                yield pa.RecordBatch.from_arrays(kept + new, names=schema.names)
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return picked.mapInArrow(run, schema)
