"""Column expressions shared by every job: names, stems, outcomes, times."""

from ledgerlane.functions.names import (
    base_name,
    encode_uri_path,
    file_stem,
    encoded_stem,
    decode_uri_path,
    is_hidden_name,
    is_top_level,
    register_functions,
)
from ledgerlane.functions.outcomes import (
    ACCEPTED,
    NAME_EXISTS,
    CHECKSUM_EXISTS,
    NAME_AND_CHECKSUM_EXIST,
    OUTCOMES,
    REJECTIONS,
    ACCEPTED_STATE,
    outcome_code,
    outcome_from_texts,
    state_text,
    message_text,
)
from ledgerlane.functions.times import format_ledger_time, parse_ledger_time
from ledgerlane.functions.values import (
    is_decimal_text,
    cents_value,
    digits_only,
    normalise_message,
    number_value,
)

__all__ = [
    "base_name", "encode_uri_path", "file_stem", "encoded_stem", "decode_uri_path",
    "is_hidden_name", "is_top_level", "register_functions",
    "ACCEPTED", "NAME_EXISTS", "CHECKSUM_EXISTS", "NAME_AND_CHECKSUM_EXIST",
    "OUTCOMES", "REJECTIONS", "ACCEPTED_STATE", "outcome_code", "outcome_from_texts",
    "state_text", "message_text", "format_ledger_time", "parse_ledger_time",
    "is_decimal_text", "cents_value", "number_value", "digits_only", "normalise_message",
]
