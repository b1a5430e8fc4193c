"""Size-limited sampling for training classifiers and the compression dictionary."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import checkpoint_step, sanitize_text
from starmill.storage.scratch import release

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class SampleLimit:
    """Maximum rows and text bytes collected to the driver, regardless of corpus size.

    Texts are never truncated, so any id that exceeds 1/16 of either limit on its own is skipped.
    """

    rows: int = 4_000
    bytes: int = 2**24


class Sample(NamedTuple):
    """Sampled texts, their labels, and the number of labelled rows per class in the corpus."""

    texts: pa.Array
    labels: list
    class_sizes: dict


def draw_balanced_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Sample:
    """Return a class-balanced sample of ``docs``. ``labels`` maps ``doc_id`` to ``label``.

    Sampling is based on id hashes, so it does not depend on row order or partitioning. A small
    class's unused quota goes to the other classes. Null ids, labels and texts are excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().head(MAX_CLASSES + 1))
    if not class_sizes:
        return Sample(pa.array([], pa.string()), [], class_sizes)
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")

    # "lot" is the id hash scaled by class size, i.e. the row's expected rank within its class.
    class_size = F.map_from_arrays(
        F.lit(list(class_sizes)), F.lit(list(class_sizes.values()))
    )[F.col("label")]
    expected_rank = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53 * class_size
    sampled_labels = (
        labels.withColumn("lot", expected_rank)
        .filter(F.col("lot") < limit.rows)
        .distinct()
        .orderBy("lot", "doc_id", "label")
        .limit(limit.rows)
    )
    texts = checkpoint_step(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.col("text") != "")
        .select("lot", "label", sanitize_text().alias("text"))
    )
    table = texts.join(
        F.broadcast(_select_hashes_within_limit(texts, limit)), "lot"
    ).toArrow()
    release(texts)
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return Sample(
        table["text"].combine_chunks(), table["label"].to_pylist(), class_sizes
    )


def _select_hashes_within_limit(texts: DataFrame, limit: SampleLimit) -> DataFrame:
    """Return the lowest scaled hashes whose combined texts fit ``limit``, shuffling only sizes."""
    num_rows, num_bytes = F.col("rows"), F.col("size")
    window = Window.orderBy("lot")
    within_limit = (F.sum(num_rows).over(window) <= limit.rows) & (
        F.sum(num_bytes).over(window) <= limit.bytes
    )
    return (
        texts.groupBy("lot")
        .agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size"))
        .filter(
            (num_bytes <= limit.bytes // 16) & (num_rows <= max(1, limit.rows // 16))
        )
        .withColumn("fits", within_limit)
        .filter("fits")
        .select("lot")
    )
