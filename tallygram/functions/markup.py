"""Functions for cleaning and decoding escaped XML and HTML text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    create_map,
    decode,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    try_element_at,
    unhex,
    when,
)

# Escaped HTML fragments to remove from a post body, in removal order.
BODY_MARKUP = ("&lt", "p&gt", "&#xA", "code&gt", "&gt", "&quot", ";", "/")

# Predefined entities and valid code point ranges in XML 1.0.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&", "&quot;": '"', "&apos;": "'"}
_XML_CHAR_RANGES = (
    (0x9, 0xA),
    (0xD, 0xD),
    (0x20, 0xD7FF),
    (0xE000, 0xFFFD),
    (0x10000, 0x10FFFF),
)


def clean_body(body: Column | str) -> Column:
    """Remove the ``BODY_MARKUP`` fragments from an escaped post body without decoding it.

    This is not tag stripping: fragments are removed sequentially, each from the result of the previous
    removal, and the names of other tags remain.
    """
    for fragment in BODY_MARKUP:
        body = replace(body, lit(fragment))
    return body


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric XML entities in a single pass. Anything XML does not define is left unchanged."""
    pieces = regexp_extract_all(text, lit("&#?[0-9A-Za-z]+;|[^&]+|&"), 0)
    return array_join(transform(pieces, _decode_entity), "")


def _decode_entity(piece: Column) -> Column:
    entity_map = create_map(
        *(lit(text) for entity in _ENTITIES.items() for text in entity)
    )
    code_point = coalesce(
        regexp_extract(piece, "^&#0*([0-9]{1,7});", 1).try_cast("int"),
        conv(regexp_extract(piece, "^&#x0*([0-9A-Fa-f]{1,6});", 1), 16, 10).try_cast(
            "int"
        ),
    )
    is_valid_char = lit(False)
    for low, high in _XML_CHAR_RANGES:
        is_valid_char |= code_point.between(low, high)
    # Prepend a byte order mark so that the decoder does not strip a literal U+FEFF.
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    decoded = coalesce(
        try_element_at(entity_map, piece), when(is_valid_char, character), piece
    )
    return when(piece.startswith("&"), decoded).otherwise(piece)
