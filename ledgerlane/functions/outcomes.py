"""The four-way ingest decision and the texts it leaves in the ledger.

A file is judged on two flags: is its name already taken in the destination,
and has its checksum ever been logged.  The ledger stores the decision as a
``State`` and a ``Message`` text; these texts are stored data, read back by
later runs and by audits, so they are kept exactly as they have always been
written (spelling and the two spaces after ``Name`` included).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED = "ACCEPTED"
NAME_EXISTS = "NAME_EXISTS"
CHECKSUM_EXISTS = "CHECKSUM_EXISTS"
NAME_AND_CHECKSUM_EXIST = "NAME_AND_CHECKSUM_EXIST"
OUTCOMES = (ACCEPTED, NAME_EXISTS, CHECKSUM_EXISTS, NAME_AND_CHECKSUM_EXIST)
REJECTIONS = (NAME_EXISTS, CHECKSUM_EXISTS, NAME_AND_CHECKSUM_EXIST)

# Ledger texts per outcome, as (State, Message).  The table ledger stores an
# empty Message for a taken name; CSV ledgers of old wrote a single space.
ACCEPTED_STATE = "MOVE SUCCESS: File's Name  dosen't exist yet !"
NAME_EXISTS_STATE = "MOVE FAILED: File's Name Already Exists"
FAILED_STATE = "MOVE FAILED"
LEDGER_TEXTS = {
    ACCEPTED: (ACCEPTED_STATE, "Cheksum dosen't exist yet !"),
    NAME_EXISTS: (NAME_EXISTS_STATE, ""),
    CHECKSUM_EXISTS: (FAILED_STATE, "Cheksum Exists Already !"),
    NAME_AND_CHECKSUM_EXIST: (FAILED_STATE, "Cheksum AND Name Exists Already !"),
}


def outcome_code(name_taken: Column, checksum_seen: Column) -> Column:
    """Outcome code from the two flags (both must be non-null booleans)."""
    return (
        F.when(name_taken & checksum_seen, F.lit(NAME_AND_CHECKSUM_EXIST))
        .when(name_taken, F.lit(NAME_EXISTS))
        .when(checksum_seen, F.lit(CHECKSUM_EXISTS))
        .otherwise(F.lit(ACCEPTED))
    )


def _lookup(outcome: Column, index: int) -> Column:
    expr = None
    for code, texts in LEDGER_TEXTS.items():
        expr = (F.when if expr is None else expr.when)(outcome == F.lit(code), F.lit(texts[index]))
    return expr


def state_text(outcome: Column) -> Column:
    """The ledger ``State`` text of an outcome code."""
    return _lookup(outcome, 0)


def message_text(outcome: Column) -> Column:
    """The ledger ``Message`` text of an outcome code."""
    return _lookup(outcome, 1)


def outcome_from_texts(state: Column, message: Column) -> Column:
    """Recognise the outcome of a stored ledger row, null when unrecognised.

    ``message`` must already be normalised (null or blank read as '').
    The accepted and name-taken outcomes are known from the State alone.
    """
    return (
        F.when(state == F.lit(ACCEPTED_STATE), F.lit(ACCEPTED))
        .when(state == F.lit(NAME_EXISTS_STATE), F.lit(NAME_EXISTS))
        .when(
            (state == F.lit(FAILED_STATE)) & (message == F.lit(LEDGER_TEXTS[CHECKSUM_EXISTS][1])),
            F.lit(CHECKSUM_EXISTS),
        )
        .when(
            (state == F.lit(FAILED_STATE))
            & (message == F.lit(LEDGER_TEXTS[NAME_AND_CHECKSUM_EXIST][1])),
            F.lit(NAME_AND_CHECKSUM_EXIST),
        )
    )
