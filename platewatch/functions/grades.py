"""Letter grades and their score bands. Scores are penalty points: lower is better."""

from __future__ import annotations

from platewatch.functions.sql import literals

# A, B and C are awarded; Z and P are pending; N is not graded yet.
KNOWN_GRADES = ("A", "B", "C", "Z", "P", "N")
AWARDED_GRADES = ("A", "B", "C")

# Inclusive lower bounds of the B and C score bands.
GRADE_B_MIN_SCORE = 14
GRADE_C_MIN_SCORE = 28


def grade_for_score(score: str) -> str:
    """Map a score to its letter grade. Returns null for negative scores and fractional scores between two bands."""
    return f"""CASE
        WHEN {score} >= 0 AND {score} <= {GRADE_B_MIN_SCORE - 1} THEN 'A'
        WHEN {score} >= {GRADE_B_MIN_SCORE} AND {score} <= {GRADE_C_MIN_SCORE - 1} THEN 'B'
        WHEN {score} >= {GRADE_C_MIN_SCORE} THEN 'C'
    END"""


def normalize_grade(grade: str) -> str:
    """Trim and uppercase a stored grade."""
    return f"upper(trim({grade}))"


def is_known_grade(grade: str) -> str:
    """Check whether a stored grade is in ``KNOWN_GRADES``, ignoring case and surrounding spaces."""
    return f"({normalize_grade(grade)} IN ({literals(KNOWN_GRADES)}))"
