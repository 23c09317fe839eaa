"""Brute-force reference implementations of the operators, shared across test modules."""

import hashlib
import re
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import pairwise

import xxhash


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    unvisited, component_ids = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        component_ids |= dict.fromkeys(component, component[0])
    return component_ids


def find_overlaps(
    texts: Iterable[str | None], items: list[tuple], window_size: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word positions and matching benchmark item IDs."""
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            ngram_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    lengths, overlaps = set(map(len, ngram_index)), []
    for words in map(plain_words, texts):
        positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    item_ids |= matched_ids
        overlaps.append((len(words), positions, sorted(map(str, item_ids - {None}))))
    return overlaps


def label_turn_violations(turns: Iterable[tuple]) -> list[tuple]:
    """Sort one conversation's (turn, role, text) rows and append each row's violation or None."""
    rows, seen = [], set()
    for turn, role, text in sorted(turns, key=lambda row: (row[0] is not None, *row)):
        violation = None
        if not split_words(text):
            violation = "blank"
        elif (role, text) in seen:
            violation = "duplicate"
        elif split_words(text)[-1][-1] not in ".!?":
            violation = "truncated"
        seen.add((role, text))
        rows.append((turn, role, text, violation))
    return rows


def find_min_cost_repair(
    rows: list[tuple], costs: tuple = (1, 2, 5, 5)
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and (role, text) turns of the minimum-cost repair.

    Uses uniform-cost search, breaking ties by audit string.
    """
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs
    frontier, visited = [(0, "", (), 0)], set()
    while True:
        cost, audit, repaired, index = heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (initials, index) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((initials, index))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        for role in ("user", "assistant"):
            heappush(
                frontier,
                (cost + insert_cost, audit + "I", (*repaired, (role, "")), index),
            )
        if index < len(rows):
            _, role, text, violation = rows[index]
            heappush(frontier, (cost + delete_cost, audit + "D", repaired, index + 1))
            if violation in (None, "truncated"):
                cost += truncated_cost * bool(violation)
                heappush(
                    frontier, (cost, audit + "K", (*repaired, (role, text)), index + 1)
                )
                for role in ("user", "assistant"):
                    heappush(
                        frontier,
                        (
                            cost + rerole_cost,
                            audit + "R",
                            (*repaired, (role, text)),
                            index + 1,
                        ),
                    )


def audit_conversation(turns: Iterable[tuple]) -> tuple:
    """Audit one conversation.

    Return the counts of gaps, blank, duplicate and truncated turns, and invalid role transitions,
    followed by the repair's cost, audit string and digest.
    """
    rows = label_turn_violations(turns)
    turn_numbers = {row[0] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        [row[3] for row in rows].count, ("blank", "duplicate", "truncated")
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, repaired = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return n_gaps, *violation_counts, n_invalid_transitions, cost, audit, digest
