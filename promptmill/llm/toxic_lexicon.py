"""Lexicon for the toxicity grammar: small built-in word lists and insults learned from labels."""

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, map_batches

# The grammar's closed word classes in English, German, French and Spanish.
FUNCTION_WORDS = {
    "target": "you your yourself he she him her they them people "
    "du dich dir euch tu toi vous tú usted eres",
    "intent": "will ll gonna going shall should must werde vais voy",
    "negator": "not never no nobody neither nor cannot nicht kein keine nie pas jamais nunca",
    "contrast": "but however yet aber sondern mais pero sino",
    "reporter": "said says told called calls wrote claimed shouted quoted reported "
    "sagte nannte dit traité dijo llamó",
    "quote": '" “ ” „ « »',
}
VIOLENT_VERBS = (
    "kill murder stab shoot strangle hurt beat punch burn destroy torture".split()
)
# Seed list of common English insults, so the grammar works without labelled data.
COMMON_INSULTS = (
    "idiot idiots moron morons imbecile stupid dumb loser losers jerk scum bastard asshole "
    "worthless pathetic"
).split()

STEM_WILDCARD = "*"

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_DOCUMENTS = 3
_MIN_ATTRIBUTION = 0.5
_ATTRIBUTION_PASSES = 2

_POSTINGS_SCHEMA = pa.schema({"label": pa.int32(), "entries": pa.list_(pa.int32())})


def fold_case(text: str) -> str:
    """Lowercase ``text`` while preserving character offsets."""
    return text.replace("İ", "i").lower()


class LexiconMatcher:
    """Finds lexicon entries in a text. An entry ending in ``*`` is a stem and matches any suffix."""

    def __init__(self, entries: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for entry in entries:
            key = entry.removesuffix(STEM_WILDCARD)
            _, existing_entries = self._automaton.get(key, (0, ()))
            self._automaton.add_word(key, (len(key), (*existing_entries, entry)))
        self._automaton.make_automaton()

    def find(self, folded_text: str) -> Iterator[tuple[int, str]]:
        """Yield (start offset, entry) for every matching word in the case-folded text."""
        for last_index, (length, entries) in self._automaton.iter(folded_text):
            start = last_index + 1 - length
            if not (start and folded_text[start - 1].isalnum()):
                has_suffix = folded_text[last_index + 1 : last_index + 2].isalnum()
                yield from (
                    (start, e)
                    for e in entries
                    if not has_suffix or e.endswith(STEM_WILDCARD)
                )


def learn_insult_lexicon(examples: DataFrame, max_entries: int) -> dict[str, float]:
    """Learn weighted words and stems that predict toxicity in ``examples`` (``text``, ``label``).

    Each toxic document distributes one unit of attribution across its candidate entries, in
    proportion to their attribution elsewhere. This prunes words that only co-occur with real
    insults, for example in duplicates of one toxic text. An entry's weight is the smoothed
    fraction of its documents that are toxic.
    """
    entries = sorted({*_candidates(examples, max_entries), *COMMON_INSULTS})
    matcher = LexiconMatcher(entries)
    entry_to_id = {entry: entry_id for entry_id, entry in enumerate(entries)}

    def build_postings(batch: pa.RecordBatch) -> Columns:
        matched_ids = [
            list({entry_to_id[entry] for _, entry in matcher.find(fold_case(text))})
            for text in batch["text"].to_pylist()
        ]
        return {"label": batch["label"], "entries": matched_ids}

    postings = map_batches(examples, build_postings, _POSTINGS_SCHEMA).toArrow()
    entry_lists = postings["entries"].combine_chunks()
    entry_ids = entry_lists.flatten().to_numpy()
    doc_indices = entry_lists.value_parent_indices().to_numpy()
    doc_counts = np.bincount(entry_ids, minlength=len(entries))
    is_toxic = postings["label"].to_numpy()[doc_indices] == 1
    entry_ids = entry_ids[is_toxic]
    doc_indices = doc_indices[is_toxic]
    toxic_counts = np.bincount(entry_ids, minlength=len(entries))
    is_built_in = np.isin(entries, COMMON_INSULTS)
    weights = (toxic_counts + is_built_in) / (doc_counts + 1)

    attribution = toxic_counts * ~_is_rare_or_redundant(entries, toxic_counts)
    for _ in range(_ATTRIBUTION_PASSES):
        scores = (attribution * weights**2)[entry_ids]
        normalized_scores = scores / np.maximum(
            np.bincount(doc_indices, scores)[doc_indices], 1e-12
        )
        attribution = np.bincount(entry_ids, normalized_scores, len(entries))
    selected_ids = np.flatnonzero(is_built_in | (attribution >= _MIN_ATTRIBUTION))
    return {entries[entry_id]: float(weights[entry_id]) for entry_id in selected_ids}


def _candidates(examples: DataFrame, limit: int) -> list[str]:
    """Return the most frequent words and stems whose toxic rate exceeds ``(1 + base_rate) / 2``."""
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    ]
    candidates = (
        examples.select("label", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
        .select("toxic", "seen", F.explode(F.array("word", *stems)).alias("entry"))
        .filter(F.col("entry") != "")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter(F.col("toxic") >= _MIN_TOXIC_DOCUMENTS)
        .filter(F.col("toxic") > F.col("seen") * (1 + base_rate) / 2)
        .orderBy(F.desc("toxic"), "entry")
        .limit(limit)
    )
    return [row.entry for row in candidates.collect()]


def _is_rare_or_redundant(entries: list[str], toxic_counts: np.ndarray) -> np.ndarray:
    """Flag rare entries, and stems that match no more toxic documents than a longer entry does."""
    count_by_entry = dict(zip(entries, toxic_counts))
    redundant_stems = {
        stem
        for entry, count in count_by_entry.items()
        for stem in (entry[:length] + STEM_WILDCARD for length in _STEM_LENGTHS)
        if stem != entry and count_by_entry.get(stem) == count
    }
    return np.array([entry in redundant_stems for entry in entries]) | (
        toxic_counts < _MIN_TOXIC_DOCUMENTS
    )
