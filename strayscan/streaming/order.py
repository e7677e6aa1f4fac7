"""Track out-of-order rows in streams that rely on arrival order."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strayscan.errors import OutOfOrderError
from strayscan.sources import files

_OUT_OF_ORDER_DIR = "_out_of_order"


def handle_out_of_order(
    spark: SparkSession, output_dir: str, batch_id: int, n_late: int, strict: bool
) -> None:
    """Raise on late rows if `strict`, otherwise record their count. Replays are counted once."""
    if n_late and strict:
        raise OutOfOrderError(
            f"batch {batch_id} holds {n_late} rows older than an earlier batch's"
        )
    if n_late:
        files.write_text(
            spark, f"{output_dir}/{_OUT_OF_ORDER_DIR}/batch-{batch_id}", str(n_late)
        )


def count_out_of_order(spark: SparkSession, output_dir: str) -> int:
    """Return the number of out-of-order rows recorded by the stream writing to `output_dir`."""
    counts_dir = f"{output_dir}/{_OUT_OF_ORDER_DIR}"
    file_names = files.list_names(spark, counts_dir, "batch-*")
    return sum(
        int(files.read_text(spark, f"{counts_dir}/{name}")) for name in file_names
    )
