"""Find minimum-cost edits that make roles alternate, using Hirschberg's divide and conquer.

A conversation is modelled as a four-state machine. A *step* maps each state transition to its
minimum cost and a label that orders edit scripts for tie-breaking. A row is a step labelled by its
edit codes. A sequence of steps can be summarized as a single step labelled by ranks, so the same
search finds the states both between the rows of a section and between sections.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the role for an inserted or reassigned turn, and the resulting state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
_CONVERSATIONS_PER_BATCH = 1000

Step = dict[tuple[int, int], tuple[int, str | int]]


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a truncated turn. KEEP has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _build_row_step(role_initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build a row's transitions: up to two insertions (more would revisit a state), then its edit."""
    step = {}
    for from_state in STATES:
        state = from_state
        for n_inserted in range(3):
            options = [(state, costs.delete, DELETE)]
            if fault in (None, TRUNCATED):
                penalty = costs.truncated if fault else 0
                options.append((_NEXT_STATE[state], penalty + costs.rerole, REROLE))
                if role_initial == _EXPECTED_ROLE[state][0]:
                    options.append((_NEXT_STATE[state], penalty, KEEP))
                if role_initial == "s" and state == START:
                    options.append((AFTER_SYSTEM, penalty, KEEP))
            for to_state, cost, edit_code in options:
                candidate = (
                    n_inserted * costs.insert + cost,
                    n_inserted * INSERT + edit_code,
                )
                step[from_state, to_state] = min(
                    candidate, step.get((from_state, to_state), candidate)
                )
            state = _NEXT_STATE[state]
    return step


def _build_final_step(costs: EditCosts) -> Step:
    """Build the insertions that complete a conversation. All transitions end in the same state."""
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return {
        (state, START): (n * costs.insert, n * INSERT)
        for state, n in missing_turns.items()
    }


def _forward_pass(steps: Sequence[Step], first: int) -> dict[int, tuple[int, int]]:
    """Return the minimum cost to reach each state and the rank of its first optimal edit script."""
    forward_costs = {first: (0, 0)}
    for step in steps:
        best = {}
        for (from_state, to_state), (cost, label) in step.items():
            if from_state in forward_costs:
                prefix_cost, rank = forward_costs[from_state]
                candidate = prefix_cost + cost, rank, label
                best[to_state] = min(candidate, best.get(to_state, candidate))
        by_edit_script = sorted(
            (candidate[1:], state) for state, candidate in best.items()
        )
        forward_costs = {
            state: (best[state][0], rank)
            for rank, (_, state) in enumerate(by_edit_script)
        }
    return forward_costs


def _backward_pass(steps: Sequence[Step], last: int) -> dict[int, int]:
    """Return the minimum cost from each state to the `last` state."""
    backward_costs = {last: 0}
    for step in reversed(steps):
        suffix_costs, backward_costs = backward_costs, {}
        for (from_state, to_state), (cost, _) in step.items():
            if to_state in suffix_costs:
                total = cost + suffix_costs[to_state]
                backward_costs[from_state] = min(
                    total, backward_costs.get(from_state, total)
                )
    return backward_costs


def _find_best_path(
    steps: Sequence[Step], first: int, last: int
) -> list[tuple[int, int]]:
    """Return each step's transition on the minimum-cost path, breaking ties by edit script order."""
    if len(steps) == 1:
        return [(first, last)]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward_costs = _forward_pass(left, first)
    backward_costs = _backward_pass(right, last)
    _, _, mid_state = min(
        (cost + backward_costs[state], rank, state)
        for state, (cost, rank) in forward_costs.items()
        if state in backward_costs
    )
    return _find_best_path(left, first, mid_state) + _find_best_path(
        right, mid_state, last
    )


class EditPlanner:
    """Plans edits for conversation sections. A `last` state of None marks the final section.

    Rows are represented by their role `initial` and `fault`, and sections by their `summary`.
    """

    def __init__(self, costs: EditCosts):
        self._closing = _build_final_step(costs)
        self._steps = {
            (role_initial, fault): _build_row_step(role_initial, fault, costs)
            for role_initial in ("s", "u", "a", None)
            for fault in (None, *FAULTS)
        }

    def _of_rows(self, rows: list[dict]) -> list[Step]:
        return [self._steps[row["initial"], row["fault"]] for row in rows]

    def summary(self, rows: list[dict]) -> list[tuple]:
        """Summarize rows as one step of (from state, to state, cost, edit script rank) tuples."""
        return _summarize_steps(self._of_rows(rows))

    def merge(self, summaries: list[list[dict]]) -> list[tuple]:
        """Merge the summaries of consecutive sections into one."""
        return _summarize_steps(_summaries_to_steps(summaries))

    def ends(
        self, summaries: list[list[dict]], first: int, last: int | None
    ) -> list[tuple]:
        """Return the first and last state of each consecutive section."""
        steps = _summaries_to_steps(summaries)
        if last is not None:
            return _find_best_path(steps, first, last)
        states = [
            from_state
            for from_state, _ in _find_best_path([*steps, self._closing], first, START)
        ]
        return list(pairwise([*states[:-1], None]))

    def edits(
        self, rows: list[dict], first: int, last: int | None
    ) -> list[list[tuple]]:
        """Return each row's edit and adjacent insertions as (step offset, edit code, new role)."""
        steps = self._of_rows(rows) + [self._closing] * (last is None)
        edits_by_row = []
        for step, (state, to_state) in zip(
            steps, _find_best_path(steps, first, last or START)
        ):
            _, edit_codes = step[state, to_state]
            if step is not self._closing:
                edits_by_row.append([])
            for offset, edit_code in enumerate(
                edit_codes, 1 if step is self._closing else 1 - len(edit_codes)
            ):
                role = _EXPECTED_ROLE[state] if edit_code in (INSERT, REROLE) else None
                edits_by_row[-1].append((offset, edit_code, role))
                state = _NEXT_STATE[state]
        return edits_by_row


def _summarize_steps(steps: Sequence[Step]) -> list[tuple]:
    return [
        (from_state, to_state, *cost_and_rank)
        for from_state in STATES
        for to_state, cost_and_rank in _forward_pass(steps, from_state).items()
    ]


def _summaries_to_steps(summaries: list[list[dict]]) -> list[Step]:
    return [
        {
            (entry["before"], entry["after"]): (entry["cost"], entry["rank"])
            for entry in summary
        }
        for summary in summaries
    ]


def digests(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each conversation's edit script and the SHA-256 of its lines.

    The input must be sorted rows of (conversation ID, edit code, line).
    """

    def digest_conversation(conv_id: object, rows: Iterable[tuple]) -> dict:
        edit_script = bytearray()
        hasher = hashlib.sha256()
        separator = b""
        for _, edit_code, line in rows:
            edit_script += edit_code.encode()
            if line is not None:
                hasher.update(separator + line)
                separator = b"\n"
        return dict(
            zip(schema.names, (conv_id, edit_script.decode(), hasher.hexdigest()))
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records = (
        digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter(0))
    )
    for chunk in batched(records, _CONVERSATIONS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)
