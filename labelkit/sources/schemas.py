"""Explicit schemas of every input table.

Ids are 16-digit hex strings and some would infer as numbers, so nothing is ever read with schema
inference.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HUMAN_ANNOTATIONS = _struct(
    ("ImageID", StringType()),
    ("Source", StringType()),
    ("LabelName", StringType()),
    ("Confidence", DoubleType()),
    ("labeled_at", TimestampType()),
    ("delivery_no", IntegerType()),
)

MACHINE_ANNOTATIONS = _struct(
    ("ImageID", StringType()),
    ("Source", StringType()),
    ("LabelName", StringType()),
    ("Confidence", DoubleType()),
)

CLASS_VOCAB = _struct(("label_code", StringType()))

CLASS_DESCRIPTIONS = _struct(("label_code", StringType()), ("display_name", StringType()))

BLOCKED_IMAGES = _struct(("ImageID", StringType()), ("reason", StringType()))

TUNING_LABELS = _struct(("id", StringType()), ("labels", StringType()))

SAMPLE_SUBMISSION = _struct(("image_id", StringType()), ("labels", StringType()))

MODEL_LOGITS = _struct(
    ("image_id", StringType()),
    ("model_id", StringType()),
    ("view", IntegerType()),
    ("label_codes", ArrayType(StringType())),
    ("logits", ArrayType(FloatType())),
    ("count_pred", FloatType()),
)

IMAGE_FEATURES = _struct(("image_id", StringType()), ("features", ArrayType(FloatType())))

IMAGE_FILES = _struct(
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

# Ranked vocabulary, label-set and statistics files written between stages.
RANKED_VOCABULARY = _struct(("label_code", StringType()), ("counts", LongType()), ("class_idx", IntegerType()))

LABEL_SET_CSV = _struct(("ImageID", StringType()), ("LabelName", StringType()))

SUBMISSION_CSV = _struct(("image_id", StringType()), ("labels", StringType()))

TABLES = {
    "human_annotations": HUMAN_ANNOTATIONS,
    "machine_annotations": MACHINE_ANNOTATIONS,
    "class_vocab": CLASS_VOCAB,
    "class_descriptions": CLASS_DESCRIPTIONS,
    "blocked_images": BLOCKED_IMAGES,
    "tuning_labels": TUNING_LABELS,
    "sample_submission": SAMPLE_SUBMISSION,
    "model_logits": MODEL_LOGITS,
    "image_features": IMAGE_FEATURES,
    "image_files": IMAGE_FILES,
}
