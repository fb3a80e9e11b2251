"""Codes derived from ids: booking references, zero-padded tags, seat labels and deterministic hashes."""

from string import ascii_uppercase, digits

from opslake.functions.sql import literal

BOOKING_REF_LENGTH = 6
SEAT_LETTERS = "ABCDEF"


def booking_ref(booking_id: str) -> str:
    """Encode the id in base 36 using the alphabet A-Z, 0-9, so 1 becomes AAAAAB. Large ids wrap around."""
    base36 = f"conv(pmod({booking_id}, {36**BOOKING_REF_LENGTH}), 10, 36)"
    padded = f"lpad({base36}, {BOOKING_REF_LENGTH}, '0')"
    return f"translate({padded}, '{digits + ascii_uppercase}', '{ascii_uppercase + digits}')"


def transaction_ref(payment_id: str) -> str:
    return f"format_string('PAY%012d', {payment_id})"


def bag_tag(baggage_id: str) -> str:
    return f"format_string('BAG%010d', {baggage_id})"


def seat_label(ordinal: str) -> str:
    """Convert a zero-based seat index to its label: 0 is 1A, 7 is 2B."""
    seats_per_row = len(SEAT_LETTERS)
    return f"concat({ordinal} DIV {seats_per_row} + 1, substr('{SEAT_LETTERS}', int(pmod({ordinal}, {seats_per_row})) + 1, 1))"


def seat_ordinal(label: str) -> str:
    """Convert a seat label to its zero-based index; null unless it exactly matches the ``seat_label`` format."""
    row = f"try_cast(regexp_extract({label}, r'^([1-9][0-9]{{0,17}})[{SEAT_LETTERS}]\\z') AS bigint)"
    return f"(({row} - 1) * {len(SEAT_LETTERS)} + instr('{SEAT_LETTERS}', right({label}, 1)) - 1)"


def deterministic_hash(seed: int, namespace: str, key: str) -> str:
    """Hash the arguments with SHA-256 and return the first four bytes as an unsigned little-endian integer."""
    digest = f"sha2(concat({literal(f'{seed}|{namespace}|')}, {key}), 256)"
    return f"bigint(conv(regexp_replace(substr({digest}, 1, 8), '(..)(..)(..)(..)', '$4$3$2$1'), 16, 10))"
