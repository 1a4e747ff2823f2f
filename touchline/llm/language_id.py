"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from touchline.llm.batches import flatten_bytes, map_slices
from touchline.llm.byte_cnn import (
    PADDING,
    ByteNetwork,
    NetworkConfig,
    split_into_windows,
    extract_padded_windows,
)
from touchline.llm.columns import text_or_empty, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network and its class labels. Both are unset if there was no labelled training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over all bytes."""
        # Column 0 is `UNDETERMINED`, which argmax selects only when all probabilities are zero.
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            data, offsets = flatten_bytes(texts)
            windows, text_idx = split_into_windows(data, offsets, self.network.shape)
            window_lengths = (
                windows[:, : self.network.shape.window_bytes] != PADDING
            ).sum(axis=1)
            weights = window_lengths / np.diff(offsets)[text_idx]
            np.add.at(
                probabilities[:, 1:],
                text_idx,
                self.network.probabilities(windows) * weights[:, None],
            )
            probabilities[
                ~np.array(pc.match_substring_regex(texts, _LETTER_PATTERN))
            ] = 0
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = pa.array(probabilities.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def has_letter(text_column: str) -> Column:
    """Return whether the text contains a letter in any script."""
    return text_or_empty(text_column).rlike(_LETTER_PATTERN)


def train_language_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    *,
    max_windows: int = 40_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on at most `max_windows` windows of labelled text, roughly balanced by language.

    Windows are sampled from the whole text by content hash, so the model is unaffected by row
    order or other columns, and duplicate texts add no examples. Rows with no label or no letters
    are skipped. Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    text = text_or_empty(text_column)
    language = col(language_column).cast("string")
    labelled = docs.where(language.isNotNull() & has_letter(text_column)).select(
        language.alias("language"),
        text.cast("binary").alias("bytes"),
        xxhash64(text).alias("content"),
        ceil(octet_length(text) / config.window_bytes).alias("n_windows"),
    )
    window_counts = dict(
        labelled.groupBy("language").sum("n_windows").take(MAX_LANGUAGES + 1)
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    if not window_counts:
        return LanguageModel()

    downsample_factors = [
        max(1, total * len(window_counts) // max_windows)
        for total in window_counts.values()
    ]
    downsample_factor = map_from_arrays(
        lit(list(window_counts)), lit(downsample_factors)
    )[col("language")]
    start = explode(sequence(lit(1), length("bytes"), lit(config.window_bytes)))
    sample_hash = xxhash64("content", "start")
    sample = (
        labelled.withColumn("one_in", downsample_factor)
        .withColumn("start", start)
        .where(pmod(sample_hash, col("one_in")) == 0)
        .select(
            "language", substring("bytes", col("start"), config.span).alias("window")
        )
        .distinct()
        .orderBy(xxhash64("window", "language"))
        .take(max_windows)
    )
    if not sample:
        return LanguageModel()
    languages, class_ids = np.unique(
        [row.language for row in sample], return_inverse=True
    )
    data, offsets = flatten_bytes(pa.array([row.window for row in sample], pa.binary()))
    network = ByteNetwork(config, len(languages))
    network.fit(
        extract_padded_windows(data, offsets[:-1], offsets[1:], config.span), class_ids
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], predicted from the full text and no other column.

    Null texts and texts with no letters are `UNDETERMINED` with a score of 0, as is every text if
    the model has no languages. Ties are broken by language sort order. Duplicate rows are
    preserved and empty input gives empty output. Other columns pass through unless their name
    collides with a result column (including `prefix`).
    """
    schema = "struct<lang_pred: string, score: double>"
    prediction = map_slices(text_or_empty(text_column), lambda: model.predict, schema)
    return with_struct_fields(docs, prefix, prediction)
