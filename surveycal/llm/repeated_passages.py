"""Repeated passages: phrases that recur, compiled to automata that find them in every text.

1. Recurring passages are confirmed by counting: chunks of neighbouring windows
   that stand in two places, and single windows where chunks differ in part.
   One place of each passage supplies its words, as a phrase.
2. Texts are dealt into shards of bounded size.  A shard gets the phrases that its
   own texts can hold, so its automaton is bounded too, and each text is read by
   one automaton however large the corpus grows.
3. The Aho-Corasick automaton of a shard runs over its texts and reports every
   occurrence of every phrase.  It compares words, not hashes of them.

Words are runs of characters other than ASCII white space.  Null texts have none.
A text longer than a shard has a shard of its own size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycal.llm.repeated_runs import Chunks, compare_windows, kept_rows, keyed_texts, scan_chunks, word_elements
from surveycal.session import cut_lineage

SHARD_WORDS = 300_000


class PhraseAutomaton:
    """Finds every occurrence of given phrases, word by word.

    Each word of the phrases has a number, spelled with two symbols.  So a node of
    the automaton has few branches even if the phrases have very many words.
    """

    def __init__(self, phrases: Iterable[str]):
        split = [p.encode().split() for p in phrases]
        self.numbers = {word: i for i, word in enumerate({w for words in split for w in words}, start=1)}
        self.base = int(np.sqrt(len(self.numbers))) + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for words in split:
            self.automaton.add_word(self.spell(words), len(words))
        self.automaton.make_automaton()

    def spell(self, words: list[bytes]) -> str:
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), dtype=np.uint32, count=len(words))
        symbols = np.stack([1 + numbers // self.base, 1 + self.base + numbers % self.base], axis=1)
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Which of the words lie in an occurrence of a phrase."""
        change = np.zeros(len(words) + 1, dtype=np.int64)
        if len(self.automaton) and words:
            for last, length in self.automaton.iter(self.spell(words)):
                end = last // 2 + 1
                change[end - length] += 1
                change[end] -= 1
        return np.cumsum(change)[:-1] > 0


def phrase_spans(chunks: Chunks, whole: np.ndarray, chosen: np.ndarray, repeated: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The recurring passages in some chunks of a text: chunk id, first word and end."""
    for c in whole:
        yield int(chunks.ids[c].astype(np.int64)), chunks.first[c], chunks.last[c] + chunks.length
    for c in np.setdiff1d(chosen, whole):
        places = np.arange(chunks.first[c], chunks.last[c] + 1)
        places = places[np.isin(chunks.windows[places], repeated)]
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            if len(run):
                yield int(chunks.ids[c].astype(np.int64)), run[0], run[-1] + chunks.length


def remove_passages(docs: DataFrame, length: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the runs of ``length`` words that also start elsewhere.

    Returns one row a document: ``doc_id``, ``n`` words, ``n_removed``, ``n_spans``
    (unbroken removed parts) and ``kept_sha256`` of the other words, joined by one
    space.  Runs are judged on the input and never cross texts.
    """

    def phrases_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value, elements, *places, repeated in zip(batch["text"], word_elements(batch["text"]), batch["whole"], batch["chosen"], batch["repeated"]):
                words, (whole, chosen) = value.encode().split(), (np.sort(np.asarray(p, dtype=np.int64)) for p in places)
                spans = phrase_spans(Chunks(elements, length), whole, chosen, np.asarray(repeated, dtype=np.int64).astype(np.uint64))
                found += [(i, b" ".join(words[start:end]).decode()) for i, start, end in spans]
            yield pd.DataFrame(found, columns=["ids", "phrase"])

    def locate(texts: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        automaton, rows = PhraseAutomaton(phrases["phrase"]), []
        for key, value in zip(texts["text_key"], texts["text"]):
            removed = automaton.covered(words := value.encode().split())
            spans = np.count_nonzero(removed & ~np.concatenate([[False], removed[:-1]]))
            rest = b" ".join([w for w, gone in zip(words, removed) if not gone])
            rows.append((key, np.count_nonzero(removed), spans, hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(rows, columns=["text_key", "n_removed", "n_spans", "kept_sha256"])

    rows = keyed_texts(docs, doc_id, text)
    scanned, pairs, chunks = scan_chunks(rows, "words", length)
    sources = compare_windows(rows, chunks, chunks.where("again").select("at.*"), "words", length)
    phrases = cut_lineage(sources.select("text", "whole", "chosen", "repeated").mapInPandas(phrases_of, "ids long, phrase string"), "phrases")

    shards = 1 + (scanned.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS
    shard = F.pmod("text_key", F.lit(shards)).alias("shard")
    holders = cut_lineage(pairs.join(phrases.select("ids"), "ids", "left_semi").select("text_key", "ids", shard), "phrase-holders")
    wanted = holders.select("shard", "ids").distinct().join(phrases, "ids").select("shard", "phrase")
    texts = rows.join(holders.select("text_key").distinct().hint("merge"), "text_key", "left_semi").dropDuplicates(["text_key"])
    located = texts.select(shard, "text_key", "text").groupBy("shard").cogroup(wanted.groupBy("shard"))
    results = located.applyInPandas(locate, "text_key long, n_removed long, n_spans long, kept_sha256 string")
    return kept_rows(scanned, results, length)
