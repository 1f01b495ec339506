"""Label dictionaries, label indexing and feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, MAX_CLASSES


def label_dictionary(df: DataFrame, col: str = "string_label") -> list[str]:
    """Distinct labels of ``df`` in ascending code-point order.

    Index i of the list is the label index of that name. Only the distinct
    names (a partial-aggregated distinct, bounded by the number of classes)
    reach the driver; the size is checked before anything is collected.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    names = [r[0] for r in distinct.limit(MAX_CLASSES + 1).collect()]
    if len(names) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels in {col}")
    # Spark orders strings by UTF-8 bytes, which is code-point order; sort the
    # same way on the driver.
    return sorted(names, key=lambda s: s.encode("utf-8"))


def indexer(labels: list[str], input_col: str = "string_label", output_col: str = "label"):
    """A fitted StringIndexer for ``labels``; unseen labels raise an error."""
    return StringIndexerModel.from_labels(
        labels, inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def index_labels(df: DataFrame, labels: list[str], input_col: str = "string_label",
                 output_col: str = "label") -> DataFrame:
    """Add the label index as a DOUBLE carrying nominal metadata.

    The metadata tells MLlib's tree learners how many classes there are, so a
    training part that lacks a class still yields K-class models.
    """
    if output_col in df.columns:
        df = df.drop(output_col)
    return indexer(labels, input_col, output_col).transform(df)


def label_rank(col: str = "string_label") -> Column:
    """Label index (DOUBLE) of each row of a table with one row per label."""
    return (F.row_number().over(Window.orderBy(col)) - 1).cast("double")


def rank_labels(df: DataFrame, col: str = "string_label", output_col: str = "label") -> DataFrame:
    """Add the label index by a join, for any number of labels.

    For tables that no model is fitted on; ``index_labels`` adds what MLlib needs.
    """
    ranks = df.select(col).distinct().select(col, label_rank(col).alias(output_col))
    return df.drop(output_col).join(ranks, col)


def label_name(prediction: Column, labels: list[str]) -> Column:
    """Class name of a predicted index, as a literal-array lookup."""
    return F.element_at(F.array(*[F.lit(n) for n in labels]), prediction.cast("int") + 1)


def label_index(name: Column, labels: list[str]) -> Column:
    """Label index (DOUBLE) of a class name, as a literal-array lookup."""
    return (F.array_position(F.array(*[F.lit(n) for n in labels]), name) - 1).cast("double")


def decoder(labels: list[str], input_col: str = "prediction",
            output_col: str = "predicted_label") -> IndexToString:
    """Pipeline stage turning predicted indices back into class names."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def assembler(features: list[str] = FEATURES, output_col: str = "features") -> VectorAssembler:
    """Pack the feature columns, in order, into one vector (nulls fail)."""
    return VectorAssembler(inputCols=list(features), outputCol=output_col, handleInvalid="error")


def feature_array(features: list[str] = FEATURES) -> Column:
    """The features as a dense ARRAY<DOUBLE>, each FLOAT widened exactly."""
    return F.array(*[F.col(c).cast("double") for c in features])


def select_features(df: DataFrame, features: list[str] = FEATURES) -> list[Column]:
    """Feature columns matched by name and cast to FLOAT.

    Raises when the table lacks any of them, so a scene is never scored by
    position against the wrong columns.
    """
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"table lacks model features: {missing}")
    return [F.col(c).cast("float").alias(c) for c in features]
