"""Incrementally pack images into new shards from a stream of manifest lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.plans.images.packing import match_files, pack_entries
from loadbay.runtime import materialized
from loadbay.sources.shards import is_complete
from loadbay.sources.storage import qualify_path
from loadbay.sources.tfrecord import SUFFIX
from loadbay.streaming.sinks import append_batch, run_available_now


def pack_arriving_images(
    lines: DataFrame, image_root: str, prefix: str, quarantine: str, checkpoint: str
) -> None:
    """Pack the image for each pending manifest line exactly once.

    Batch N writes shards with the prefix ``<prefix>-batchN``. If they are complete, a replay does not
    rewrite them. Lines that cannot be packed go to the ``quarantine`` table with their ``problem``.
    """
    prefix = qualify_path(lines.sparkSession, prefix)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_prefix = f"{prefix}-batch{batch_id:06d}"
        with materialized(match_files(batch_df, image_root)) as entries_df:
            rejects_df = entries_df.filter(col("problem").isNotNull()).drop("n_bytes")
            append_batch(rejects_df, quarantine, batch_id)
            if not is_complete(batch_prefix, SUFFIX):
                pack_entries(entries_df, image_root, batch_prefix)

    run_available_now(lines, quarantine, checkpoint, process_batch)
