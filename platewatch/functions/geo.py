"""Expressions for the map bounding box, grid cells and planar distance.

Stored coordinates have seven decimal places, so every position lies on an integer lattice with a step of 1e-7
degrees. Integer arithmetic on that lattice keeps cell boundaries and distance ties exact.
"""

from __future__ import annotations

# Inclusive map bounding box, in degrees. Coordinates outside it are treated as invalid.
SOUTH, NORTH = 40.4, 41.0
WEST, EAST = -74.3, -73.7

METRES_PER_DEGREE_LATITUDE = 111_195
METRES_PER_DEGREE_LONGITUDE = 84_300
STEPS_PER_DEGREE = 10_000_000
METRES_PER_STEP_Y = METRES_PER_DEGREE_LATITUDE / STEPS_PER_DEGREE
METRES_PER_STEP_X = METRES_PER_DEGREE_LONGITUDE / STEPS_PER_DEGREE
BOX_STEPS = round(max(NORTH - SOUTH, EAST - WEST) * STEPS_PER_DEGREE)
_LOW_PART_BASE = 2**20

IN_MAP_BOX = f"latitude >= {SOUTH} AND latitude <= {NORTH} AND longitude >= {WEST} AND longitude <= {EAST}"

# Position in lattice steps north (y) and east (x) of the bounding box's south-west corner.
LATTICE_POINT = {
    "y": f"CAST((latitude - {SOUTH}) * {STEPS_PER_DEGREE} AS BIGINT)",
    "x": f"CAST((longitude - ({WEST})) * {STEPS_PER_DEGREE} AS BIGINT)",
}


def grid_cell(cells_per_degree: int) -> dict[str, str]:
    """Return the ``cell_y`` and ``cell_x`` expressions for the grid cell containing a row's coordinates."""
    return {
        "cell_y": f"CAST(floor(latitude * {cells_per_degree}) AS INT)",
        "cell_x": f"CAST(floor(longitude * {cells_per_degree}) AS INT)",
    }


def offsets(pairs: list[tuple[int, int]]) -> str:
    """Explode each row into one row per offset pair, adding the columns ``dy`` and ``dx``."""
    return (
        "inline(array("
        + ", ".join(f"struct({dy} AS dy, {dx} AS dx)" for dy, dx in pairs)
        + "))"
    )


# Offsets for a cell and its eight neighbours.
NEIGHBOUR_CELL_OFFSETS = offsets([(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])


def squared_distance_metres(dy: str, dx: str) -> str:
    """Return the squared distance, in square metres, for an offset of ``dy`` and ``dx`` lattice steps."""
    dy_metres = f"(({dy}) * {METRES_PER_STEP_Y}D)"
    dx_metres = f"(({dx}) * {METRES_PER_STEP_X}D)"
    return f"({dy_metres} * {dy_metres} + {dx_metres} * {dx_metres})"


def distance_sort_keys(dy: str, dx: str) -> str:
    """Return sort keys that order offsets within the bounding box by distance. Only equal distances tie.

    The exact squared distance needs 80 bits, so it is split into a high and a low part.
    """
    squares = {
        METRES_PER_DEGREE_LATITUDE**2: f"({dy}) * ({dy})",
        METRES_PER_DEGREE_LONGITUDE**2: f"({dx}) * ({dx})",
    }
    high = " + ".join(
        f"{weight}L * ({square} DIV {_LOW_PART_BASE})"
        for weight, square in squares.items()
    )
    low = " + ".join(
        f"{weight}L * mod({square}, {_LOW_PART_BASE})"
        for weight, square in squares.items()
    )
    return f"{high} + ({low}) DIV {_LOW_PART_BASE}, mod({low}, {_LOW_PART_BASE})"
