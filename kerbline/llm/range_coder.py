"""An adaptive context-mixing range coder for one block of token ids.

Three models predict the next id. The order-2 and order-1 models predict the id that recently followed the previous
two ids or the previous id, with a confidence from 0 to 3. The order-0 model tracks id frequencies. The mixer splits
the coding range among the three by how often each was correct at the same confidence levels. All state is reset
for every block and learned from the ids already coded, so no model parameters are stored.

A block is split into lanes of consecutive ids. Each lane has its own coder, but all lanes share the models and
advance in lockstep, so one vectorized operation codes an id in every lane. All arithmetic is exact.
"""

from __future__ import annotations

import numpy as np

IDS_PER_LANE = 1024
MIX_BITS = 10
ID_BITS = 20
WORD_BITS = 32
CONTEXT_BITS = 17
WORD_MASK = (1 << WORD_BITS) - 1
FULL_RANGE, LEAST_RANGE = (1 << 63) - 1, 1 << 31
# Every id needs at least one order-0 slot, so the vocabulary must be smaller than the number of slots.
MAX_VOCABULARY = 1 << (ID_BITS - 1)
RECOUNT_AFTER_STEPS = (1, 4, 16, 48, 128, 384)

# A mixer context is both confidences and whether the predictions agree. An outcome adds which ones were correct.
_CONFIDENCE_2, _CONFIDENCE_1, _, _RIGHT_2, _RIGHT_1 = np.indices(
    (4, 4, 2, 2, 2)
).reshape(5, -1)
CONTEXT_BY_OUTCOME = np.arange(len(_RIGHT_1)) // 4
MODEL_BY_OUTCOME = np.where(_RIGHT_2, 0, np.where(_RIGHT_1, 1, 2))


def _if_negative(
    selector: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Branchless ``np.where(selector < 0, ...)`` for 32-bit integers. Branches would be mispredicted half the time."""
    return if_false ^ ((if_true ^ if_false) & (selector >> 31))


class Predictor:
    """A predicted id and confidence per context. A miss lowers the confidence, or replaces the id if it is already 0."""

    def __init__(self, n_contexts: int, confidence: np.ndarray, is_correct: np.ndarray):
        self.entries = np.zeros(n_contexts, np.int32)
        self.next_confidence = np.where(
            is_correct, np.minimum(confidence + 1, 3), confidence - 1
        ).astype(np.int32)

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Set ``ids`` to each lane's prediction, and return the confidences."""
        entries = self.entries.take(contexts)
        self.contexts, self.ids = contexts, entries >> 2
        return entries & 3

    def learn(self, ids: np.ndarray, outcomes: np.ndarray) -> None:
        """Update the predictions from the observed ids. If lanes share a context, the last write wins."""
        confidence = self.next_confidence.take(outcomes)
        self.entries[self.contexts] = _if_negative(
            confidence, ids << 2, self.ids << 2 | confidence
        )


class Mixture:
    """The three models and their mixing weights. The encoder and decoder maintain identical state."""

    def __init__(self, vocabulary: int, n_steps: int, n_lanes: int):
        self.vocabulary = vocabulary
        self.step = 0
        self.counted = 0
        self.order_2 = Predictor(1 << CONTEXT_BITS, _CONFIDENCE_2, _RIGHT_2)
        self.order_1 = Predictor(vocabulary, _CONFIDENCE_1, _RIGHT_1)
        self.last = self.last_but_one = np.zeros(n_lanes, np.int64)
        self.ids = np.zeros((n_steps, n_lanes), np.int32)
        self.outcomes = np.zeros((n_steps, n_lanes), np.uint8)
        self.id_counts = np.zeros(vocabulary, np.int64)
        self.wins = np.ones((CONTEXT_BY_OUTCOME[-1] + 1, 3), np.int64)
        self.least_entry = np.where(_RIGHT_2 | _RIGHT_1, vocabulary, 0)
        self._recount()

    def _recount(self) -> None:
        ids, outcomes = (
            history[self.counted : self.step].ravel()
            for history in (self.ids, self.outcomes)
        )
        self.counted, self.id_of_slot = self.step, None
        # The order-0 model codes only the ids that both predictors miss, so it counts only those.
        self.id_counts += np.bincount(ids[outcomes & 3 == 0], minlength=self.vocabulary)
        slots = _quantize_frequencies(16 * self.id_counts + 1, ID_BITS)
        # Append a sentinel entry for a correctly predicted id, which takes its model's entire range.
        self.slots = np.append(slots, 1 << ID_BITS).astype(np.int32)
        self.first_slot = np.append(np.cumsum(slots) - slots, 0).astype(np.int32)

        indices = CONTEXT_BY_OUTCOME, MODEL_BY_OUTCOME
        np.add.at(
            self.wins, indices, np.bincount(outcomes, minlength=len(MODEL_BY_OUTCOME))
        )
        weights = _quantize_frequencies(self.wins, MIX_BITS)
        self.weight = weights[indices].astype(np.int32)
        self.base = (np.cumsum(weights, axis=1) - weights)[indices].astype(
            np.int32
        ) << ID_BITS

    def predict(self) -> None:
        """Prepare the distribution of every lane's next id."""
        confidence_2 = self.order_2.predict(
            (self.last_but_one * 40503 + self.last) & ((1 << CONTEXT_BITS) - 1)
        )
        confidence_1 = self.order_1.predict(self.last)
        agree = self.order_2.ids == self.order_1.ids
        self.both_wrong = ((confidence_2 << 3 | confidence_1 << 1 | agree) << 2).astype(
            np.int64
        )

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose coding intervals contain the given points."""
        if self.id_of_slot is None:
            ids = np.arange(self.vocabulary, dtype=np.min_scalar_type(self.vocabulary))
            self.id_of_slot = np.repeat(ids, self.slots[:-1])
        past_order_2, past_order_1 = (
            points - bases.take(self.both_wrong) for bases in (self.base[1:], self.base)
        )
        slots = (past_order_1 / self.weight.take(self.both_wrong)).astype(np.int64)
        predicted = _if_negative(past_order_2, self.order_2.ids, self.order_1.ids)
        return _if_negative(
            past_order_1,
            predicted,
            self.id_of_slot.take(slots, mode="clip").astype(np.int32),
        )

    def consume(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's coding interval, and update the models for the next step."""
        hit_flags = (ids == self.order_2.ids).view(np.uint8) * 2 + (
            ids == self.order_1.ids
        ).view(np.uint8)
        outcomes = self.both_wrong + hit_flags
        self.last_but_one, self.last = self.last, ids.astype(np.int64)
        entries = np.maximum(self.last, self.least_entry.take(outcomes))
        weights = self.weight.take(outcomes)
        start = self.base.take(outcomes) + weights * self.first_slot.take(entries)
        width = weights * self.slots.take(entries)

        self.order_2.learn(ids, outcomes)
        self.order_1.learn(ids, outcomes)
        self.ids[self.step], self.outcomes[self.step] = ids, outcomes
        self.step += 1
        if self.step in RECOUNT_AFTER_STEPS:
            self._recount()
        return start, width


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts along the last axis to integer frequencies out of ``2 ** bits``, each at least 1."""
    return 1 + counts * ((1 << bits) - counts.shape[-1]) // counts.sum(
        axis=-1, keepdims=True
    )


def _get_lane_layout(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return -(-n_ids // n_lanes), n_lanes


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode one or more ids below ``vocabulary`` as a 16-bit word count per lane, then all lanes' 32-bit words."""
    if vocabulary > MAX_VOCABULARY:
        raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
    n_steps, n_lanes = _get_lane_layout(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_steps * n_lanes - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    mixture = Mixture(vocabulary, n_steps, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, FULL_RANGE)
    # A lane's code is the sum of its addends, each shifted one word further right. Carries are propagated at the end.
    addends = np.zeros(n_lanes * (n_steps + 2), np.int64)
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    write_pos = lane_starts.copy()
    for step_ids in ids_by_step:
        mixture.predict()
        start, width = mixture.consume(step_ids)
        unit = range_size >> (MIX_BITS + ID_BITS)
        low += unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < LEAST_RANGE)
        addends[write_pos[renorm_lanes]], low[renorm_lanes] = low[renorm_lanes], 0
        write_pos[renorm_lanes] += 1
        range_size[renorm_lanes] <<= WORD_BITS
    addends[write_pos] = low

    n_words = write_pos - lane_starts + 2
    addends = addends.reshape(n_lanes, -1)[np.arange(n_steps + 2) < n_words[:, None]]
    words = (addends >> WORD_BITS) + np.roll(addends & WORD_MASK, 1)
    while (carries := words >> WORD_BITS).any():
        words = (words & WORD_MASK) + np.roll(carries, -1)
    return n_words.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode_ids(encoded: bytes, n_ids: int, vocabulary: int) -> np.ndarray:
    """Decode the output of :func:`encode_ids` back into token ids."""
    n_steps, n_lanes = _get_lane_layout(n_ids)
    n_words = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.int64)
    mixture = Mixture(vocabulary, n_steps, n_lanes)
    read_pos = np.cumsum(n_words) - n_words + 2
    code = words[read_pos - 2] << WORD_BITS | words[read_pos - 1]
    range_size = np.full(n_lanes, FULL_RANGE)
    for _ in range(n_steps):
        mixture.predict()
        unit = range_size >> (MIX_BITS + ID_BITS)
        start, width = mixture.consume(mixture.find((code // unit).astype(np.int32)))
        code -= unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < LEAST_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << WORD_BITS | words[read_pos[renorm_lanes]]
        )
        read_pos[renorm_lanes] += 1
        range_size[renorm_lanes] <<= WORD_BITS
    return mixture.ids.T.ravel()[:n_ids]
