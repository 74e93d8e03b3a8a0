"""Pseudorandom permutations computed per row, without a sort."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

_ROUNDS = 8


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the permutation of 0 to `size` - 1 determined by `key`.

    Indices are arranged on a near-square grid just large enough to hold them. Each Feistel round
    shifts every column by a keyed hash and transposes the grid, which is a bijection for any hash
    output. An index that maps to a padding cell is permuted again until it is back in range
    (cycle walking; Black and Rogaway, 2002). No padding cell is visited twice, so the walk
    terminates. There are fewer padding cells than grid rows, so few indices need cycle walking.
    """
    # Use an even row count: shifting odd-length columns can only produce even permutations.
    n_rows = 2 * ceil(sqrt(size) / 2)
    n_columns = call_function("div", size + n_rows - 1, n_rows)
    rounds = sequence(lit(1), lit(_ROUNDS))

    def feistel_round(cell: Column, round_no: Column) -> Column:
        row = call_function("div", cell, n_columns)
        column = cell % n_columns
        shift = pmod(xxhash64(key, round_no, column), n_rows)
        return column * n_rows + (row + shift) % n_rows

    def cycle_walk_step(cell: Column, _: Column) -> Column:
        return when(cell < size, cell).otherwise(aggregate(rounds, cell, feistel_round))

    def cycle_walk(cell: Column) -> Column:
        steps = sequence(lit(1), n_rows * n_columns - size)
        return when(cell < size, cell).otherwise(
            aggregate(steps, cell, cycle_walk_step)
        )

    return aggregate(rounds, index.cast("long"), feistel_round, cycle_walk)
