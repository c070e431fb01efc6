"""A recovery drill: stop the streaming load at its most delicate moment and resume it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillhouse.schemas import FACTS, REJECTS
from tillhouse.sources.store import Transaction
from tillhouse.warehouse.loads import LineLoader, load_lines


class PlannedStop(Exception):
    """The drill's stand-in for a crash."""


class NeverStopped(ValueError):
    """The load ended before the chunk in which the drill was to stop it."""


@contextmanager
def planned_stop(in_chunk: int) -> Iterator[LineLoader]:
    """Give the block a loader that aborts its stream between the dimensions and the facts of one chunk.

    Chunks count from 0. The store is left as a crash would leave it: with dimension files that no
    commit lists, and saved progress that ends before the chunk. A new load resumes from there.
    Raises ``NeverStopped`` if the block ends without that stop.
    """
    finished_chunks = 0

    def load(
        transaction: Transaction,
        lines: DataFrame,
        min_year: int,
        products: DataFrame | None = None,
    ) -> DataFrame:
        nonlocal finished_chunks

        def append(table: str, rows: DataFrame) -> DataFrame:
            if table in (FACTS.name, REJECTS.name) and finished_chunks == in_chunk:
                raise PlannedStop(f"stopping before the facts of chunk {in_chunk}")
            return transaction.append(table, rows)

        new_facts = load_lines(transaction, lines, min_year, append, products=products)
        finished_chunks += 1
        return new_facts

    try:
        yield load
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    else:
        raise NeverStopped(
            f"the load ended after {finished_chunks} chunks and never stopped in chunk {in_chunk}"
        )
