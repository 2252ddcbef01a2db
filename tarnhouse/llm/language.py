"""Language identification by words, backing off to character n-grams (Jauhiainen et al., "HeLI", 2016).

For each language, the cost of an in-vocabulary word is its negative log frequency, or a fixed penalty if the word was
not seen in that language. An out-of-vocabulary word takes the mean cost of its known n-grams, at the longest length
with any match. The language with the lowest total cost for the text is predicted.

Executors keep a bounded number of the most frequent features in memory. If the model is larger, the remaining words are
scored by joining the materialized table of all features, so the bound only affects where a word is scored. There are
far fewer n-grams than words. If they fit in half the capacity, they are all kept in memory and only words are joined.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.names import unique_column_name
from tarnhouse.llm.columns import bit_field, in_fold
from tarnhouse.llm.text import (
    TokenizedTexts,
    decode_utf8,
    map_texts,
    concat_ranges,
    hash_strings,
)
from tarnhouse.operators.conform import union_by_name
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    materialize_and_measure,
    short_lived_shuffles,
)

UNDETERMINED = "und"
MAX_GRAM_CHARS = 4
MAX_ENTRIES = 1_000_000
MAX_LANGUAGES = 2_000
# Cost of a feature not seen in a language, equivalent to a frequency of one in ten million.
PENALTY = 7.0
# Sentinel n-gram length for whole-word features.
_WORD_TABLE_INDEX = 0
_TIE_BREAK_BITS = 10


@dataclass(frozen=True)
class FeatureTable:
    """Per-language scores (`savings`: penalty minus cost) for words or for n-grams of one length, sorted by hash."""

    hashes: np.ndarray
    languages: np.ndarray
    savings: np.ndarray

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        unique_hashes, starts, counts = np.unique(
            self.hashes, return_index=True, return_counts=True
        )
        return pd.Index(unique_hashes), starts, counts

    def credit(
        self,
        totals: np.ndarray,
        words: TokenizedTexts,
        word_indices: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Add each word's mean known-feature score to `totals` by text and language; return a mask of matched words."""
        index, starts, counts = self._index
        positions = index.get_indexer(hashes.view(np.int64))
        word_indices = word_indices[positions >= 0]
        positions = positions[positions >= 0]
        match_counts = np.bincount(word_indices, minlength=len(words.owners))
        entries = concat_ranges(starts[positions], counts[positions])
        word_indices = np.repeat(word_indices, counts[positions])
        flat_indices = (
            words.owners[word_indices] * totals.shape[1] + self.languages[entries]
        )
        totals += np.bincount(
            flat_indices,
            self.savings[entries] / match_counts[word_indices],
            totals.size,
        ).reshape(totals.shape)
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: `languages` by descending training word count, and `tables` for words, then 1-grams, 2-grams, ...

    The tables hold the most frequent features, each with all its languages. If truncated, `entries` has the full set.
    """

    languages: list[str]
    tables: list[FeatureTable]
    entries: DataFrame | None = None
    holds_all_grams: bool = False

    def identify(
        self, docs: DataFrame, text: str = "text", prediction: str = "prediction"
    ) -> DataFrame:
        """Return every row with its text replaced by `prediction`, a struct of `lang` and a `score` from 0 to 1.

        The score is the language's normalized likelihood, with the square root of the word count as temperature because
        words are far from independent. Ties go to the language with more training words. Null texts and texts without
        letters get `und` with score 0, as do all texts if the model has no languages.
        """
        row_id_col, scores_col, joined_scores_col = (
            unique_column_name(docs.columns, name)
            for name in ("row", "tally", "further")
        )
        if self.entries is None:
            predicted = docs.withColumn(scores_col, self.predict(text))
            return predicted.drop(text, prediction).withColumnRenamed(
                scores_col, prediction
            )

        schema = "struct<totals: array<double>, words: bigint, has_letter: boolean, lacking: array<string>>"
        local_scores = map_texts(
            partial(
                _score_known_words, self.tables[_WORD_TABLE_INDEX], len(self.languages)
            ),
            text,
            schema,
        )
        with short_lived_shuffles(docs.sparkSession):
            # Materialize to keep the generated row ids stable.
            rows = materialize(
                docs.withColumns(
                    {
                        row_id_col: F.monotonically_increasing_id(),
                        scores_col: local_scores,
                    }
                ).drop(text)
            )
            missing_words = rows.select(
                F.col(row_id_col).alias("row"),
                F.explode(F.col(scores_col)["lacking"]).alias("word"),
            )
            joined_scores = self._joined_savings(missing_words).toDF(
                row_id_col, joined_scores_col
            )
        predicted = rows.join(joined_scores, row_id_col, "left").withColumn(
            scores_col, self._decision(F.col(scores_col), F.col(joined_scores_col))
        )
        return predicted.drop(
            row_id_col, joined_scores_col, prediction
        ).withColumnRenamed(scores_col, prediction)

    def predict(self, text: Column | str) -> Column:
        """Predict from the in-memory `tables` alone. Equivalent to `identify` only if the model has no `entries`."""
        predict_batch = partial(_predict_batch, self.languages, self.tables)
        return map_texts(predict_batch, text, "struct<lang: string, score: double>")

    def _joined_savings(self, occurrences: DataFrame) -> DataFrame:
        """Return, for each `row`, a map from language to the total score of the row's `word` occurrences."""
        words = self.entries.where(F.col("length") == _WORD_TABLE_INDEX).select(
            F.col("feature").alias("word"), "savings"
        )
        word_if_unknown = F.when(F.isnull("savings"), F.col("word"))
        word_scores = materialize(
            skew_join(occurrences, words, ["word"], "left").withColumn(
                "word", word_if_unknown
            )
        )
        unknown_words = word_scores.where("word IS NOT NULL").drop("savings")
        ngram_score_dfs = []
        if self.holds_all_grams:
            texts = unknown_words.groupBy("row").agg(
                F.concat_ws(" ", F.sort_array(F.collect_list("word"))).alias("text")
            )
            totals = map_texts(
                partial(_totals, self.tables, len(self.languages)),
                "text",
                "array<double>",
            )
            ngram_scores = texts.select("row", F.posexplode_outer(totals))
        else:
            ngram_score_dfs = _gram_savings(
                unknown_words, self.entries, len(self.tables) - 1
            )
            keyed = unknown_words.select("row", F.xxhash64("word").alias("key"))
            mean_scores = (
                skew_join(keyed, union_by_name(ngram_score_dfs), ["key"])
                if ngram_score_dfs
                else word_scores.limit(0)
            )
            ngram_scores = mean_scores.select("row", F.inline("savings"))
        row_scores = materialize(
            word_scores.select("row", F.inline("savings"))
            .union(ngram_scores)
            .repartition("row")
            .groupBy("row", F.col("language").cast("int").alias("language"))
            .agg(F.sum("saving").alias("saving"))
            .groupBy("row")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("language", "saving"))
                ).alias("savings")
            )
        )
        discard_materialized(word_scores, *ngram_score_dfs)
        return row_scores

    def _decision(self, local_scores: Column, joined_scores: Column) -> Column:
        def select_best_language(totals: Column) -> Column:
            max_total = F.array_max(totals)
            temperature = F.sqrt(F.greatest(local_scores["words"], F.lit(1)))
            normalizer = F.aggregate(
                totals,
                F.lit(0.0),
                lambda acc, total: acc + F.pow(10.0, (total - max_total) / temperature),
            )
            best_language = F.element_at(
                F.lit(self.languages), F.array_position(totals, max_total).cast("int")
            )
            return F.struct(
                best_language.alias("lang"), (1 / normalizer).alias("score")
            )

        totals = F.transform(
            local_scores["totals"],
            lambda score, i: score + F.coalesce(joined_scores[i], F.lit(0.0)),
        )
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        # Bind the totals to a lambda argument so they are evaluated only once.
        return F.when(
            local_scores["has_letter"],
            F.transform(F.array(totals), select_best_language)[0],
        ).otherwise(undetermined)


def _predict_batch(
    languages: list[str], tables: list[FeatureTable], texts: pa.Array
) -> pa.Array:
    strings = decode_utf8(texts)
    best_indices = np.full(len(strings), len(languages))
    scores = np.zeros(len(strings))
    if languages:
        words = TokenizedTexts(strings, "LM")
        totals = (
            _score_words(tables, len(languages), words)
            / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        has_letter = _have_letters(strings)
        best_indices[has_letter] = totals.argmax(axis=1)[has_letter]
        scores[has_letter] = (
            1
            / (10 ** (totals - totals.max(axis=1, keepdims=True))).sum(axis=1)[
                has_letter
            ]
        )
    labels = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.record_batch({"lang": labels, "score": scores}).to_struct_array()


def _have_letters(texts: list[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts])


def _score_words(
    tables: list[FeatureTable], languages: int, words: TokenizedTexts
) -> np.ndarray:
    totals = np.zeros((len(words.counts), languages))
    unscored = np.arange(len(words.owners))
    unscored = unscored[
        ~tables[_WORD_TABLE_INDEX].credit(totals, words, unscored, words.hashes)
    ]
    for length in range(len(tables) - 1, 0, -1):
        # N-grams include the spaces around a word, except unigrams, since a lone space is uninformative.
        padding = int(length > 1)
        counts = np.maximum(
            words.ends[unscored] - words.starts[unscored] + 2 * padding - length + 1, 0
        )
        starts = concat_ranges(words.starts[unscored] - padding, counts)
        hashes = words.spans.between(starts, starts + length)
        unscored = unscored[
            ~tables[length].credit(totals, words, np.repeat(unscored, counts), hashes)[
                unscored
            ]
        ]
    return totals


def _score_known_words(
    table: FeatureTable, languages: int, texts: pa.Array
) -> pa.Array:
    """Return each text's score `totals` for the words in `table`, and all other word occurrences as `lacking`."""
    strings = decode_utf8(texts)
    words = TokenizedTexts(strings, "LM")
    totals = np.zeros((len(strings), languages))
    missing_indices = np.flatnonzero(
        ~table.credit(totals, words, np.arange(len(words.owners)), words.hashes)
    )
    lowered = " ".join(["", *map(str.lower, strings)])
    spans = zip(
        words.starts[missing_indices].tolist(),
        words.ends[missing_indices].tolist(),
        strict=True,
    )
    missing_words = pa.array([lowered[start:end] for start, end in spans], pa.string())
    offsets = np.arange(len(strings) + 1)
    columns = {
        "totals": pa.ListArray.from_arrays(offsets * languages, totals.ravel()),
        "words": words.counts,
        "has_letter": _have_letters(strings),
        "lacking": pa.ListArray.from_arrays(
            np.searchsorted(words.owners[missing_indices], offsets), missing_words
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _totals(tables: list[FeatureTable], languages: int, texts: pa.Array) -> pa.Array:
    totals = _score_words(tables, languages, TokenizedTexts(decode_utf8(texts), "LM"))
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * languages, totals.ravel()
    )


def _gram_savings(
    words: DataFrame, entries: DataFrame, max_gram_chars: int
) -> list[DataFrame]:
    """Return materialized tables of n-gram `savings` for each distinct `word` with known n-grams, hashed as `key`."""
    unscored = materialize(words.select("word").distinct())
    score_dfs = []
    for length in range(max_gram_chars, 0, -1):
        padded = (
            F.concat(F.lit(" "), "word", F.lit(" ")) if length > 1 else F.col("word")
        )
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))."), 1)
        # Key by hash to avoid copying the word for each of its n-grams.
        features = unscored.select(
            F.xxhash64("word").alias("key"), F.explode(ngrams).alias("feature")
        )
        matched_features = skew_join(
            features,
            entries.where(F.col("length") == length).select("feature", "savings"),
            ["feature"],
        )
        score_dfs.append(materialize(_average_feature_scores(matched_features)))
        if length == 1:
            break
        previous = unscored
        unscored = materialize(
            unscored.join(score_dfs[-1], F.xxhash64("word") == F.col("key"), "anti")
        )
        discard_materialized(previous)
        if unscored.isEmpty():
            break
    discard_materialized(unscored)
    return score_dfs


def _average_feature_scores(matched_features: DataFrame) -> DataFrame:
    """Average the feature `savings` for each `key`, counting a feature missing from a language as zero."""
    sums = (
        matched_features.select("key", F.posexplode("savings").alias("place", "entry"))
        .groupBy("key", "entry.language")
        .agg(
            F.sum("entry.saving").alias("saving"),
            F.count_if(F.col("place") == 0).alias("features"),
        )
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("language", "saving")).alias("sums"),
            F.sum("features").alias("features"),
        )
    )
    means = F.transform(
        "sums",
        lambda entry: entry.withField("saving", entry["saving"] / F.col("features")),
    )
    return sums.select("key", means.alias("savings"))


def fit_language_model(
    docs: DataFrame,
    max_gram_chars: int = MAX_GRAM_CHARS,
    max_entries: int = MAX_ENTRIES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on word and n-gram counts from all rows with a language and a text, including duplicate rows.

    The model's tables are sent to every executor, so they are capped at `max_entries`. If the cap is exceeded, all
    entries are kept in a materialized table, which `LanguageModel.identify` joins.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
    labelled = docs.where(F.col(lang).isNotNull())
    occurrences = labelled.select(
        F.col(lang).cast("string").alias("lang"), F.explode(tokens).alias("feature")
    )
    with short_lived_shuffles(docs.sparkSession):
        word_counts = materialize(
            occurrences.groupBy(
                "lang", F.lit(_WORD_TABLE_INDEX).alias("length"), "feature"
            ).count()
        )
        ngram_counts, num_ngram_entries = materialize_and_measure(
            _count_ngrams(word_counts, max_gram_chars), F.count("*")
        )
    ranked = (
        word_counts.groupBy("lang")
        .agg(F.sum("count").alias("words"))
        .orderBy(F.desc("words"), "lang")
    )
    languages = [row.lang for row in ranked.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    with short_lived_shuffles(docs.sparkSession):
        entries = materialize(
            _entries(word_counts.unionByName(ngram_counts), languages)
        )
    discard_materialized(word_counts, ngram_counts)
    is_ngram = F.col("length") != _WORD_TABLE_INDEX
    holds_all_grams = 2 * num_ngram_entries <= max_entries
    if holds_all_grams:
        top_features, is_complete = _select_top_features(
            entries.where(~is_ngram), max_entries - num_ngram_entries
        )
        top_features = top_features.union(entries.where(is_ngram))
    else:
        top_features, is_complete = _select_top_features(entries, max_entries)
    feature_hash = map_texts(
        lambda batch: pa.array(hash_strings(decode_utf8(batch)).view(np.int64)),
        "feature",
        "bigint",
    )
    top_entries = top_features.select(
        "length", feature_hash.alias("hash"), "savings"
    ).select("length", "hash", F.inline("savings"))
    arrow_table = top_entries.toArrow().sort_by(
        [("hash", "ascending"), ("language", "ascending")]
    )
    lengths, *columns = (column.to_numpy() for column in arrow_table.columns)
    tables = [
        FeatureTable(*(column[lengths == length] for column in columns))
        for length in range(max_gram_chars + 1)
    ]
    if is_complete:
        discard_materialized(entries)
    return LanguageModel(
        languages, tables, None if is_complete else entries, holds_all_grams
    )


def _count_ngrams(word_counts: DataFrame, max_gram_chars: int) -> DataFrame:
    """Count n-grams per language by extracting each distinct word's longest n-grams and taking their prefixes."""
    window_pattern = F.lit(f"(?=(.{{1,{max_gram_chars}}})).")
    windows = F.regexp_extract_all(
        F.concat(F.lit(" "), "feature", F.lit(" ")), window_pattern, 1
    )
    return (
        word_counts.withColumn("window", F.explode(windows))
        .groupBy("lang", "window")
        .agg(F.sum("count").alias("count"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("window"))))
        .groupBy("lang", "length", F.left("window", "length").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .where("feature != ' '")
    )


def _entries(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Return each `length` and `feature` with its total `count` and its `savings` for each language it occurs in."""
    totals = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    entry = F.struct(
        (F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1)
        .cast("short")
        .alias("language"),
        F.greatest(PENALTY + F.log10(F.col("count") / F.col("total")), F.lit(0))
        .cast("float")
        .alias("saving"),
    )
    return (
        counts.join(F.broadcast(totals), ["lang", "length"])
        .groupBy("length", "feature")
        .agg(F.sum("count").alias("count"), F.collect_list(entry).alias("savings"))
    )


def _select_top_features(entries: DataFrame, capacity: int) -> tuple[DataFrame, bool]:
    """Return the top features with at most `capacity` per-language scores in total, and whether all features fit.

    Features are ranked by floor(log2(count)), then by hash. The cutoff comes from a histogram to avoid a global sort.
    """
    rank = F.shiftleft(F.floor(F.log2("count")), _TIE_BREAK_BITS) + bit_field(
        F.xxhash64("length", "feature"), 0, _TIE_BREAK_BITS
    )
    for bin_rank, bin_size in sorted(
        entries.groupBy(rank).agg(F.sum(F.size("savings"))).collect(), reverse=True
    ):
        capacity -= bin_size
        if capacity < 0:
            return entries.where(rank > bin_rank), False
    return entries, True


def query_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained without the `held_out` quarter of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 2, 4)
    model = fit_language_model(docs.where(~held_out))
    predicted = model.identify(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )
