"""Viterbi search and transfer matrices over the piece lattice of a text chunk.

A piece belongs to the chunk it starts in. A boundary state is the last piece that starts before
the boundary, together with its end offset. Adjacent chunks overlap by the maximum piece length, so
both independently enumerate the same states in the same order.
"""

from functools import lru_cache
from itertools import starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sensorlake.llm.arrays import pack_binary_column, lengths_to_offsets
from sensorlake.llm.memo import WordCache
from sensorlake.llm.pieces.vocabulary import Vocabulary

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# (end offset of the last piece, last piece)
State = tuple[int, str]
# (cumulative score, last piece, backpointer to the preceding path)
Path = tuple[float, str, "Path | None"]


class Chunk(NamedTuple):
    """The slice ``text[start:stop]``; the rest of ``text`` is overlap with adjacent chunks."""

    text: str
    start: int
    stop: int


def _path_to_pieces(path: Path) -> list[str]:
    pieces = []
    while path[2] is not None:
        _, piece, path = path
        pieces.append(piece)
    return pieces[::-1]


class Lattice:
    """Viterbi search over normalised text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._memo = WordCache(self._encode_stretches)
        # Chunks with no forced cut are expensive, but mostly come from long runs and so cache well.
        self.transfer_matrix = lru_cache(maxsize=32)(self._transfer_matrix)

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, which replaces spaces with its whitespace marker."""
        return self.vocabulary.processor.normalize(text)

    def chunks(self, text: str, size: int) -> list[Chunk]:
        """Split text every ``size`` characters, adding the overlap needed for boundary states."""
        overlap, chunks = self.vocabulary.longest, []
        for offset in range(0, max(len(text), 1), size):
            start = min(offset, overlap)
            stop = start + min(size, len(text) - offset)
            chunks.append(
                Chunk(text[offset - start : offset + size + overlap], start, stop)
            )
        return chunks

    def _advance(self, text: str, entry: State, stop: int) -> dict[int, list[Path]]:
        """Return the best path from ``entry`` to each state up to ``stop``, keyed by end offset."""
        vocabulary, (start, last_piece) = self.vocabulary, entry
        paths_by_end = {start: [(0.0, last_piece, None)]}
        max_end = start
        for last_index, (piece, score) in vocabulary.pieces_in(
            text[start : stop + vocabulary.longest]
        ):
            end, best = start + last_index + 1, None
            if end == max_end and vocabulary.has_single_paths:
                continue
            if end > max_end + vocabulary.longest:
                break
            for path in (
                paths_by_end.get(offset, ())
                if (offset := end - len(piece)) < stop
                else ()
            ):
                if (best is None or path[0] > best[0]) and vocabulary.can_follow(
                    path[1], piece
                ):
                    best = path
            if best is not None:
                paths_by_end.setdefault(end, []).append((best[0] + score, piece, best))
                max_end = end
        return paths_by_end

    def _path_to_cut(self, text: str, entry: State, cut: int) -> Path | None:
        """Return the best path to a forced cut, which is an offset that no piece spans."""
        return max(
            self._advance(text, entry, cut).get(cut, ()),
            key=itemgetter(0),
            default=None,
        )

    def _states(self, text: str, boundary: int) -> list[State]:
        start = max(boundary - self.vocabulary.longest, 0)
        matches = self.vocabulary.pieces_in(
            text[start : boundary + self.vocabulary.longest]
        )
        candidates = sorted(
            (start + last_index + 1, piece) for last_index, (piece, _) in matches
        )
        return [
            (end, piece)
            for end, piece in candidates
            if end - len(piece) < boundary <= end
        ] or [(0, "")]

    def _paths_to_exits(self, chunk: Chunk, entry: State) -> list[Path | None]:
        """Return the best path to each exit state. The end of a document has a single state."""
        if chunk.stop == len(chunk.text):
            return [self._path_to_cut(chunk.text, entry, chunk.stop)]
        paths_by_end = self._advance(chunk.text, entry, chunk.stop)
        path_by_state = {
            (end, path[1]): path
            for end, paths in paths_by_end.items()
            for path in paths
        }
        return [
            path_by_state.get(state) for state in self._states(chunk.text, chunk.stop)
        ]

    def _forced_cuts(self, chunk: Chunk) -> list[int]:
        core_text = chunk.text[chunk.start : chunk.stop]
        return (chunk.start + self.vocabulary.forced_cuts(core_text)).tolist()

    def _transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the best score for each entry and exit state pair, up to an additive constant.

        Every path passes through the forced cuts, so any text between the first and last cut
        contributes equally to all scores and can be skipped.
        """

        def get_scores(paths: list[Path | None]) -> list[float]:
            return [-np.inf if path is None else path[0] for path in paths]

        entries = self._states(chunk.text, chunk.start)
        cuts = self._forced_cuts(chunk)
        if not cuts:
            return np.array(
                [get_scores(self._paths_to_exits(chunk, entry)) for entry in entries]
            )
        heads = [self._path_to_cut(chunk.text, entry, cuts[0]) for entry in entries]
        return np.add.outer(
            get_scores(heads), get_scores(self._paths_to_exits(chunk, (cuts[-1], "")))
        )

    def backtrace(self, resolved_chunks: list[tuple[Chunk, int, int]]) -> pa.ListArray:
        """Return each chunk's token ids, given the indices of its entry and exit states."""
        heads, middles, tails = zip(*starmap(self._trace_ends, resolved_chunks))
        middle_ids = self.encode_closed(middles).to_numpy(zero_copy_only=False)
        ids = (
            np.concatenate([np.int32(head), middle, np.int32(tail)])
            for head, middle, tail in zip(heads, middle_ids, tails)
        )
        return pa.array(ids, TOKEN_IDS_TYPE)

    def _trace_ends(
        self, chunk: Chunk, entry: int, exit: int
    ) -> tuple[list[int], str, list[int]]:
        """Return the best path as (head ids, text between the outermost forced cuts, tail ids)."""
        to_ids = self.vocabulary.ids_of
        cuts = self._forced_cuts(chunk)
        state = self._states(chunk.text, chunk.start)[entry]
        if not cuts:
            return (
                to_ids(_path_to_pieces(self._paths_to_exits(chunk, state)[exit])),
                "",
                [],
            )
        head = self._path_to_cut(chunk.text, state, cuts[0])
        tail = self._paths_to_exits(chunk, (cuts[-1], ""))[exit]
        return (
            to_ids(_path_to_pieces(head)),
            chunk.text[cuts[0] : cuts[-1]],
            to_ids(_path_to_pieces(tail)),
        )

    def encode_closed(self, texts: list[str]) -> pa.ListArray:
        """Encode texts that start and end at forced cuts, searching duplicate segments once."""
        joined = "".join(texts)
        offsets = lengths_to_offsets([*map(len, texts)])
        is_cut = np.zeros(len(joined) + 1, bool)
        is_cut[self.vocabulary.forced_cuts(joined)] = is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        data = np.frombuffer(joined.encode(), np.uint8)
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        encoded_segments = self._memo(pack_binary_column(data, character_starts[cuts]))
        return pa.ListArray.from_arrays(
            encoded_segments.offsets.take(cuts.searchsorted(offsets)),
            encoded_segments.values,
        )

    def _encode_stretches(self, segments: list[bytes]) -> pa.Array:
        texts = map(bytes.decode, segments)
        paths = (self._path_to_cut(text, (0, ""), len(text)) for text in texts)
        return pa.array(
            [self.vocabulary.ids_of(_path_to_pieces(path)) for path in paths],
            TOKEN_IDS_TYPE,
        )


@lru_cache(maxsize=1)
def lattice_of(model: bytes) -> Lattice:
    """Return the lattice for a serialised model, cached per worker across tasks."""
    return Lattice(Vocabulary(model))
