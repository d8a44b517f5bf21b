"""Predict image labels from the silhouette of the foreground object."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_set, get, lit, when

from loadbay.functions.png import decode_rgb, decoded_size, sample_rgb
from loadbay.operators.manifest import parse_valid_entries
from loadbay.operators.skew import ensure_parallelism
from loadbay.plans.images.packing import read_manifest_and_files
from loadbay.plans.models.inputs import is_held_out
from loadbay.runtime import (
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    materialize,
    iter_rows,
)

# A silhouette is sampled on a square grid with this many points per side.
_GRID_SIZE = 12

# Images with more than MAX_SIDE x MAX_SIDE pixels are downsampled during decoding.
MAX_SIDE = 1024

_SILHOUETTE_SCHEMA = pa.schema(
    {"filename": pa.string(), "silhouette": pa.list_(pa.float32())}
)


def extract_silhouettes(blobs: DataFrame) -> DataFrame:
    """Return ``filename`` and ``silhouette`` for each decodable image. Pixel data stays local to the task."""

    def extract_features(batches: Batches) -> Batches:
        for files in iter_chunks(
            iter_rows(batches), lambda file: decoded_size(file[1])
        ):
            small_blobs = [
                blob for _, blob in files if decoded_size(blob) <= 3 * MAX_SIDE**2
            ]
            decoded = dict(zip(small_blobs, decode_rgb(small_blobs)))
            images = (
                (name, decoded[blob] if blob in decoded else sample_rgb(blob, MAX_SIDE))
                for name, blob in files
            )
            if rows := [
                (name, _compute_silhouette(rgb))
                for name, rgb in images
                if rgb is not None
            ]:
                yield rows_to_batch(rows, _SILHOUETTE_SCHEMA)

    files = ensure_parallelism(blobs.select("filename", "content"))
    return map_batches(
        files, extract_features, "filename string, silhouette array<float>"
    )


def _compute_silhouette(rgb: np.ndarray) -> np.ndarray:
    """Return the foreground shape, normalized for colour, position and scale, followed by its bounding box.

    The foreground is detected by contrast with the background colour, which is estimated from the border.
    """
    border = np.concatenate([rgb[0], rgb[-1], rgb[:, 0], rgb[:, -1]])
    contrast = np.abs(rgb - np.median(border, axis=0)).sum(axis=2)
    contrast /= max(contrast.max(), 1.0)
    foreground_mask = contrast >= contrast.max() / 2
    sample_indices, bbox = [], []
    for axis in (1, 0):
        has_foreground = foreground_mask.any(axis=axis)
        start = has_foreground.argmax()
        end = len(has_foreground) - has_foreground[::-1].argmax()
        sample_indices.append(
            start + (2 * np.arange(_GRID_SIZE) + 1) * (end - start) // (2 * _GRID_SIZE)
        )
        bbox += [start / len(has_foreground), end / len(has_foreground)]
    return np.append(contrast[np.ix_(*sample_indices)], bbox).astype(np.float32)


def classify_images(
    lines: DataFrame, blobs: DataFrame, n_labels: int = 10
) -> DataFrame:
    """Return each decodable image's manifest ``label``, if unambiguous, and its ``predicted`` label.

    Only labels from 0 to ``n_labels - 1`` are considered. A logistic regression is trained on the
    labelled images that are not ``held_out``.
    """
    labels = (
        parse_valid_entries(lines)
        .filter(col("label").between(0, n_labels - 1))
        .groupBy("filename")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )
    images = materialize(
        extract_silhouettes(blobs).join(labels, "filename", "left")
    ).withColumns(
        {
            "held_out": is_held_out(col("filename")),
            "features": array_to_vector("silhouette"),
        }
    )
    training = images.filter("label IS NOT NULL AND NOT held_out")

    training_labels = sorted(training.agg(collect_set("label")).first()[0])
    predicted = lit(next(iter(training_labels), None))
    if len(training_labels) > 1:
        classes = lit(training_labels).cast("array<long>")
        regression = LogisticRegression(labelCol="class", regParam=0.05, maxIter=12)
        model = regression.fit(
            training.withColumn("class", array_position(classes, col("label")) - 1)
        )
        images = model.transform(images)
        predicted = get(classes, col("prediction").cast("int"))
    return images.select(
        "filename", "label", "held_out", predicted.cast("long").alias("predicted")
    )


def image_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for each decodable image in ``data_dir``, including those not in the manifest."""
    return classify_images(*read_manifest_and_files(spark, data_dir))
