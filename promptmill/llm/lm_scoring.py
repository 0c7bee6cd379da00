"""Document scoring by cross-entropy difference (Moore and Lewis, 2010)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, lengths_to_offsets
from promptmill.llm.blocks import Blocks
from promptmill.llm.corpus import document_key, deduplicate_documents, select_texts
from promptmill.llm.words import mix64, split_words
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join

# Weight that the unigram model, and each higher-order model, gives to its own relative frequencies.
UNIGRAM_INTERPOLATION_WEIGHT = 0.99
NGRAM_INTERPOLATION_WEIGHT = 0.5

_UNKNOWN = np.uint64(1)
_END = np.uint64(2)
_ALL_TOKENS = np.uint64(0)
# Per-row overhead added to the text size, so that empty documents also count towards block size.
_ROW_BYTES = 64

_SCORE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "in_target": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_unknown": pa.int64(),
        "target_bits": pa.float64(),
        "background_bits": pa.float64(),
    }
)


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, order: int = 2, min_word_count: int = 2
) -> DataFrame:
    """Score each document by its similarity to a target set relative to the whole corpus.

    The target model is trained on all documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Both are interpolated n-gram models of the same ``order``
    with a shared vocabulary: the whitespace-delimited tokens that occur at least
    ``min_word_count`` times in the target. All other tokens map to a single unknown token. Scoring
    is leave-one-out: a document's own n-grams are excluded from the counts, so being in the
    training set gives it no advantage.

    Returns one row per input row with ``doc_id``, ``in_target``, ``n_tokens``, ``n_unknown``, the
    mean per-token losses ``target_bits`` and ``background_bits``, and their difference ``score``
    (lower is closer to the target). An end token is appended to every text, so a null or empty
    text has only that token. Duplicate rows are each counted, but their text is processed once. A
    null id is never in the target. If the target is empty, every word is unknown and scores are
    close to 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_texts(docs)
    digests = texts.select(
        "doc_id", "digest", (F.octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    digests = materialize_as_parquet(digests, "text-digests")
    blocks = _partition_documents(texts, digests, target_ids)

    def count_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _Tokens.of(block).target_word_counts()

    def count_ngrams(
        block: pa.Table, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            _Tokens.of(block).within(word_counts >= min_word_count).ngram_counts(order)
        )

    def score_block(
        block: pa.Table, word_counts: np.ndarray, ngram_counts: np.ndarray
    ) -> Columns:
        tokens = _Tokens.of(block).within(word_counts >= min_word_count)
        return tokens.losses(order, ngram_counts.reshape(-1, 2))

    word_totals = blocks.totals(count_words)
    scores = blocks.map(
        score_block,
        _SCORE_SCHEMA,
        word_totals,
        blocks.totals(count_ngrams, word_totals),
    )
    scores = materialize_as_parquet(scores, "document-losses")
    return (
        salted_join(digests.select("doc_id", _key()), scores, ["key"])
        .drop("key")
        .withColumn("score", F.col("target_bits") - F.col("background_bits"))
    )


def _key() -> Column:
    return document_key(F.col("doc_id"), F.col("digest")).alias("key")


def _partition_documents(
    texts: DataFrame, digests: DataFrame, target_ids: DataFrame
) -> Blocks:
    """Partition deduplicated documents into blocks, so that repeated ids or rows cause no skew.

    Each document's ``copies`` and ``in_target`` are shuffled to its block in a separate metadata
    row with null text, which avoids a wide join.
    """
    target_flags = target_ids.select(
        F.col("doc_id").cast("long"), F.lit(True).alias("in_target")
    )
    documents = digests.groupBy("doc_id", "digest", "bytes").agg(
        F.count("*").alias("copies")
    )
    documents = salted_join(
        documents, target_flags.dropna().distinct(), ["doc_id"], sized_by=digests
    )
    documents = materialize_as_parquet(documents, "distinct-documents")
    text_bytes = documents.agg(F.sum("bytes")).first()[0]
    deduplicated = deduplicate_documents(
        texts, documents.filter(F.col("copies") > 1)
    ).select(_key(), "text")
    metadata = documents.select(_key(), "copies", "in_target")
    rows = deduplicated.unionByName(metadata, allowMissingColumns=True)
    return Blocks.deal(rows, F.col("key"), text_bytes or 0)


@dataclass(frozen=True)
class _Tokens:
    """Concatenated token hashes of a block's documents, with per-document metadata."""

    keys: pa.ChunkedArray
    copies: np.ndarray
    in_target: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Tokens":
        keys = block["key"].filter(pc.is_valid(block["text"]))
        metadata = block.filter(pc.is_null(block["text"]))
        metadata = metadata.take(pc.index_in(keys, metadata["key"]))
        in_target = pc.is_valid(metadata["in_target"]).to_numpy()
        words = split_words(block["text"].drop_null().to_pylist(), verbatim=True)
        hashes = np.insert(words.hashes, words.bounds[1:], _END)
        return cls(
            keys, metadata["copies"].to_numpy(), in_target, words.counts() + 1, hashes
        )

    def target_word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct words and their counts in its target documents."""
        words, word_indices = np.unique(self.hashes, return_inverse=True)
        weights = np.repeat(self.copies * self.in_target, self.lengths)
        return words, np.bincount(word_indices, weights)[:, None]

    def within(self, vocabulary_mask: np.ndarray) -> "_Tokens":
        """Return a copy with out-of-vocabulary words replaced by the unknown token.

        ``vocabulary_mask`` has one entry per distinct word. End tokens are always kept.
        """
        word_indices = np.unique(self.hashes, return_inverse=True)[1]
        hashes = np.where(
            vocabulary_mask[word_indices] | (self.hashes == _END), self.hashes, _UNKNOWN
        )
        return replace(self, hashes=hashes)

    def ngram_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams with their target and background counts.

        The first entry holds the total token counts.
        """
        keys, ngram_indices = self._ngrams(order)
        counts = np.zeros((len(keys), 2), np.int64)
        for model_index, copies in enumerate(
            [self.copies * self.in_target, self.copies]
        ):
            weights = np.repeat(copies, self.lengths).astype(float)
            counts[:, model_index] = sum(
                np.bincount(indices, weights, len(keys)) for indices in ngram_indices
            )
            counts[0, model_index] = weights.sum()
        return keys, counts

    def losses(self, order: int, ngram_totals: np.ndarray) -> Columns:
        """Compute each document's mean loss under both models from corpus-wide n-gram counts."""
        _, ngram_indices = self._ngrams(order)
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        own_counts = [
            _count_occurrences(doc_indices << 32 | indices) for indices in ngram_indices
        ]
        offsets = lengths_to_offsets(self.lengths)
        fallback_probs = ngram_totals[ngram_indices[0], 1] / ngram_totals[0, 1]
        bits = []
        for counts, in_training_set in zip(
            ngram_totals.T, [self.in_target[doc_indices], True]
        ):
            probs = fallback_probs
            weight = UNIGRAM_INTERPOLATION_WEIGHT
            context_counts = counts[0] - self.lengths[doc_indices] * in_training_set
            leave_one_out = [
                counts[indices] - own * in_training_set
                for indices, own in zip(ngram_indices, own_counts)
            ]
            n_other_docs = leave_one_out[0][offsets[1:] - 1]
            for count in leave_one_out:
                frequency = np.divide(
                    count, context_counts, out=probs.copy(), where=context_counts > 0
                )
                probs = weight * frequency + (1 - weight) * probs
                context_counts = np.roll(count, 1)
                weight = NGRAM_INTERPOLATION_WEIGHT
                context_counts[offsets[:-1]] = n_other_docs
            bits.append(np.bincount(doc_indices, -np.log2(probs)) / self.lengths)
        n_unknown = np.bincount(
            doc_indices[self.hashes == _UNKNOWN], minlength=len(self.lengths)
        )
        columns = [self.keys, self.in_target, self.lengths, n_unknown, *bits]
        return dict(zip(_SCORE_SCHEMA.names, columns))

    def _ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram keys and, per length, the index of the n-gram ending at each token."""
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        ngrams = [mix64(self.hashes)]
        for length in range(2, order + 1):
            context = np.roll(ngrams[-1], 1)
            context[doc_starts] = length
            ngrams.append(mix64(mix64(context) + self.hashes))
        keys, ngram_indices = np.unique(
            np.concatenate([[_ALL_TOKENS], *ngrams]), return_inverse=True
        )
        return keys, ngram_indices[1:].reshape(order, len(self.hashes))


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
