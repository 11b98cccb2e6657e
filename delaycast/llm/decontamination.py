"""Find benchmark items in documents within an edit distance, whole texts at a time.

If an item occurs in a text with at most ``k`` edits and is cut into ``k + 1``
pieces, one piece occurs unchanged.  One automaton over all pieces finds those
hits in a single pass over a text; Myers' bit-parallel edit distance then checks
the text around a hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.08
SHORTEST_ITEM = 25
SHORTEST_PIECE = 6
ITEMS_PER_PASS = 50_000

_OTHER = re.compile(r"[\W_]+")


def normalise(text: str) -> str:
    """Lower case; everything but letters and digits becomes single spaces."""
    return _OTHER.sub(" ", text.lower()).strip()


def edit_budget(length: int, rate: float = ERROR_RATE) -> int:
    """Edits allowed in an item: ``rate`` of its length, but no pieces below `SHORTEST_PIECE`."""
    return max(0, min(int(length * rate), length // SHORTEST_PIECE - 1))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends first.

    One big integer holds a whole column of the distance matrix.
    """
    size = len(pattern)
    full, high = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for at, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << at
    up, down, distance = full, 0, size
    best, end = size, 0
    for at, char in enumerate(text):
        equal = places.get(char, 0)
        same = equal | down
        across = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (full & ~(across | up)), up & across
        distance += bool(plus & high) - bool(minus & high)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(same | plus)), plus & same
        if distance < best:
            best, end = distance, at + 1
    return best, end


class ItemFinder:
    """Finds the items of one benchmark block in texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item, text) in enumerate(items):
            if not text:
                continue
            budget = edit_budget(len(text), rate)
            self.items[number] = item, text, budget
            cuts = [len(text) * part // (budget + 1) for part in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:stop], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The closest match of each item in a normalised text, by item."""
        starts: dict[int, set[int]] = {}
        for end, (size, owners) in self.automaton.iter(text) if len(self.automaton) else ():
            for number, place in owners:
                starts.setdefault(number, set()).add(end + 1 - size - place)
        found: dict[int, dict] = {}
        for number, begins in starts.items():
            item, pattern, budget = self.items[number]
            checked = -1
            for begin in sorted(begins):
                if begin + budget <= checked:
                    continue
                low = max(0, begin - budget)
                checked = begin + 2 * budget
                distance, end = best_match(pattern, text[low:checked + len(pattern) + budget])
                if distance <= budget and (item not in found or distance < found[item]["distance"]):
                    found[item] = {"item_id": item, "distance": distance, "end": low + end}
        return sorted(found.values(), key=lambda x: x["item_id"])


def _search(items: Broadcast, rate: float) -> Callable[[pa.Array], pa.Array]:
    """A function over batches of texts that makes its finder once in each task."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64()), ("end", pa.int64())]))
    finders: list[ItemFinder] = []

    def search(texts: pa.Array) -> pa.Array:
        if not finders:
            finders.append(ItemFinder(items.value, rate))
        return pa.array([finders[0].find(normalise(text.as_py() or "")) for text in texts], kind)

    return search


def benchmark_items_in(text: Column, benchmark: DataFrame, item_column: str = "item_id", item_text_column: str = "text",
                       rate: float = ERROR_RATE, shortest: int = SHORTEST_ITEM) -> Column:
    """Benchmark items in each whole text, as an array of structs by item.

    Each has ``item_id`` (long), ``distance`` (edits, at most ``rate`` of the
    item's length) and ``end`` (in the normalised text).  Case, punctuation and
    white space don't count.  Items of fewer than ``shortest`` letters and digits
    prove no leak, as any text may hold them; they and items without an id match
    nothing.  Repeated items count once.  Null, empty and clean texts get
    an empty array.  A benchmark is small next to a corpus; one of more than
    ``ITEMS_PER_PASS`` items is searched for in several passes over each text.
    """
    rows = sorted({(int(row[0]), normalise(row[1])) for row in benchmark.select(item_column, item_text_column)
                  .where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()).toLocalIterator()})
    rows = [row for row in rows if len(row[1]) >= shortest]
    kind = "array<struct<item_id long, distance long, end long>>"
    context = benchmark.sparkSession.sparkContext
    found = [F.arrow_udf(_search(context.broadcast(rows[first:first + ITEMS_PER_PASS]), rate), kind)(text)
             for first in range(0, len(rows), ITEMS_PER_PASS)]
    return F.concat(*found) if found else F.array().cast(kind)
