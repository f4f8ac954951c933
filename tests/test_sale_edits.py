"""Sale edits in parallel rounds against a plain replay, one edit after the other (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from steelyard.operators.sale_edits import apply_edits
from steelyard.session import checkpoint_dir

LOTS = ("booking_item_id long, booking_id long, factory_id long, product_id long, booked_qty decimal(14,3), purchase_rate decimal(14,2), "
        "status string, received_date date, dispatched_date date")
ALLOCATIONS = "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)"
ITEM = "struct<sale_item_id:long,factory_id:long,product_id:long,sale_qty:decimal(14,3)>"


class Book:
    """A plain stock book: lots by pool in FIFO order and what every sale holds."""

    def __init__(self, lots):
        self.left = {x[0]: x[4] for x in lots}
        self.lots = sorted((x for x in lots if x[6] == "Available"), key=lambda x: (x[7] is None, str(x[7]), x[0]))
        self.held = {}

    def edit(self, sale, items):
        old = self.held.get(sale, [])
        for _, lot, q in old:
            self.left[lot] += q
        taken = []
        for item, factory, product, need in sorted(items):
            for lot in (x[0] for x in self.lots if x[2:4] == (factory, product)):
                part = min(need, self.left[lot])
                if part > 0:
                    taken.append((item, lot, part))
                    self.left[lot] -= part
                    need -= part
            if need > 0:
                for _, lot, q in taken:
                    self.left[lot] += q
                for _, lot, q in old:
                    self.left[lot] -= q
                return False
        self.held[sale] = taken
        return True


def random_book(seed, n_sales, n_edits):
    rng = random.Random(seed)
    lots = [(i, i, rng.randint(1, 2), rng.randint(1, 2), D(rng.randint(5, 60)), D(1), "Closed" if rng.random() < 0.1 else "Available",
             None if rng.random() < 0.1 else dt.date(2026, 1, rng.randint(1, 28)), None) for i in range(1, 40)]
    book = Book(lots)

    def items(seq):
        return [(seq * 10 + k, rng.randint(1, 2), rng.randint(1, 2), D(rng.randint(0, 40))) for k in range(rng.randint(1, 3))]

    for sale in range(1, n_sales + 1):
        book.edit(sale, items(-sale))
    closed = next(x[0] for x in lots if x[6] == "Closed")
    book.held[1] = [*book.held.get(1, []), (-1, closed, D(1))]  # stock of a lot that was closed by hand is not allocated again
    before = [(s, *a) for s, x in book.held.items() for a in x]
    edits = [(seq, rng.randint(1, n_sales + 3), items(seq), rng.random() < 0.15) for seq in range(1, n_edits + 1)]
    wanted = {seq: book.edit(sale, [] if deleted else new) for seq, sale, new, deleted in edits}
    return lots, before, edits, wanted, sorted((s, *a) for s, x in book.held.items() for a in x)


@pytest.mark.parametrize(("seed", "in_order", "id_width"), [(1, 0, 1 << 20), (2, 0, 7), (3, 25, 50), (4, 10_000, 1 << 20)])
def test_edits_match_a_replay(spark, seed, in_order, id_width):
    lots, before, edits, wanted, after = random_book(seed, 30, 120)
    assert 20 < sum(wanted.values()) < 110
    checkpoint_dir(spark)
    allocations = spark.createDataFrame(before, ALLOCATIONS)
    decided, moved = apply_edits(spark.createDataFrame(edits, f"seq long, sale_id long, items array<{ITEM}>, deleted boolean"),
                                 spark.createDataFrame(lots, LOTS), allocations, in_order, id_width)
    rows = decided.collect()
    assert {r.seq: r.accepted for r in rows} == wanted and len(rows) == len(wanted)
    changed = {r.sale_id for r in rows if r.accepted}
    assert sorted([a for a in before if a[0] not in changed] + [tuple(r) for r in moved.collect()]) == after
