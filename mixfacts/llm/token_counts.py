"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi recurrence then tracks
two values per position, the best score and the token count of that path, so no lattice or
backtracking is needed. Ties and edge cases follow SentencePiece:

- ties between paths are broken in favor of the longest final piece;
- a character that is not a piece is unknown, and scores 10 below the lowest-scoring piece;
- an unknown character counts as one token per UTF-8 byte if the model uses byte fallback;
  otherwise consecutive unknown characters count as one token;
- scores are accumulated in float32 and reset to zero once their magnitude exceeds 100,000.

Because of float32 rounding, a word's tokenization can depend on all the preceding text. Per-word
counts are therefore cached only if scores sum exactly; otherwise each text is processed unsplit.
"""

import heapq
import math
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from mixfacts.llm.arrays import map_arrays, lengths_to_offsets, whole_text
from mixfacts.llm.chunks import ChunkCache, build_empty_split_table

UNKNOWN_PENALTY = 10.0
RESTART_SCORE = 100_000.0

# Rank-based scores are quantized to this step so that they sum without rounding error.
_SCORE_STEP = 1 / 16


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces, their log-probabilities, and the normalizer applied before matching."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str

    @property
    def has_exact_sums(self) -> bool:
        """Whether the scores are quantized coarsely enough to sum exactly in float32."""
        return not any(score % _SCORE_STEP for score in self.scores.values())

    @classmethod
    def from_sentencepiece(
        cls, path: str | Path, ranked: bool = False
    ) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer of a SentencePiece model.

        A BPE model orders its pieces by rank and has no probabilities. With ``ranked``, scores are
        derived from Zipf's law, so token counts only approximate those of the model itself.
        """
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = _zipf_scores(len(ids)) if ranked else model.get_score(ids)
        byte_fallback = any(map(model.is_byte, range(len(model))))
        piece_scores = dict(zip(model.id_to_piece(ids), scores))
        return cls(piece_scores, byte_fallback, lambda text: model.normalize(text))


def count_tokens(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Return the token count of a text of any length, or 0 if it is null or empty.

    Rows are counted independently, so duplicate rows and other columns do not affect the result.
    """
    count_fn = _make_viterbi_counter(vocabulary)
    normalize = vocabulary.normalize

    def count_chunk_tokens(chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(count_fn, chunks.to_numpy(zero_copy_only=False)), pa.int64()
        )

    cache = ChunkCache(count_chunk_tokens, pa.int64(), _cuts(vocabulary))

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = cache.look_up(
            pa.array(map(normalize, texts.to_pylist()), pa.string())
        )
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    return map_arrays(count_text_tokens, whole_text(text), "long")


def _make_viterbi_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    scores = array("f", vocabulary.scores.values())
    for piece, score in zip(vocabulary.scores, scores):
        automaton.add_word(piece, (len(piece), score, 1))
    automaton.make_automaton()
    alphabet = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    unknown_score = float(np.float32(min(scores) - UNKNOWN_PENALTY))
    byte_fallback = vocabulary.byte_fallback
    is_exact = vocabulary.has_exact_sums

    def count(text: str) -> int:
        # Each match is (inclusive end, (length, score, num_tokens)), where num_tokens == 0 marks
        # part of a run of unknown characters. Matches are ordered by end, then longest first.
        matches = automaton.iter(text)
        if not alphabet.issuperset(text):
            unknown_matches = (
                (
                    end,
                    (1, unknown_score, len(character.encode()) if byte_fallback else 0),
                )
                for end, character in enumerate(text)
                if character not in alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        # Index i covers the prefix up to and including position i; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        add_rounded = None if is_exact else _make_rounding_adder(best_scores)
        for end, (length, score, num_tokens) in matches:
            start = end - length
            path_score = (
                best_scores[start] + score
                if is_exact
                else add_rounded(start, end, score)
            )
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                counts[end] = counts[start] + (num_tokens or not in_unknown_run[start])
                in_unknown_run[end] = not num_tokens
        return counts[len(text) - 1]

    return count


def _make_rounding_adder(
    best_scores: list[float],
) -> Callable[[int, int, float], float]:
    """Return a function that sums a match's score and ``best_scores[start]`` in float32.

    Matches must be passed in order of end position.
    """
    float32_buffer = array("f", [0.0])
    reset_index, score_offset = -1, 0.0

    def add(start: int, end: int, score: float) -> float:
        nonlocal reset_index, score_offset
        if abs(best_scores[end - 1]) > RESTART_SCORE:
            reset_index, score_offset = end - 1, best_scores[end - 1]
            best_scores[reset_index] = 0.0
        float32_buffer[0] = best_scores[start] + score
        if start < reset_index:
            float32_buffer[0] -= score_offset
        return float32_buffer[0]

    return add


def _cuts(vocabulary: UnigramVocabulary) -> np.ndarray:
    """Build the table of byte pairs between which a text can safely be split.

    A split never falls inside a piece, a character or a run of unknown characters. No splits are
    allowed unless the scores sum exactly.
    """
    split_table = build_empty_split_table()
    if not vocabulary.has_exact_sums:
        return split_table
    if vocabulary.byte_fallback:
        split_table[:] = True
    else:
        known_ascii = [byte for byte in range(128) if chr(byte) in vocabulary.scores]
        split_table[known_ascii, :] = split_table[:, known_ascii] = True
    split_table[:, 0x80:0xC0] = False
    # 0xFF is a safe separator because it never occurs in valid UTF-8.
    piece_bytes = np.frombuffer(
        b"\xff".join(map(str.encode, vocabulary.scores)), np.uint8
    )
    split_table[piece_bytes[:-1], piece_bytes[1:]] = False
    return split_table


def _zipf_scores(num_pieces: int) -> list[float]:
    frequencies = 1 / np.arange(1, num_pieces + 1)
    steps = np.round(np.log(frequencies / frequencies.sum()) / _SCORE_STEP)
    return (steps * _SCORE_STEP).tolist()
