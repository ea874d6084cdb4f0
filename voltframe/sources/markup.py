"""Parse an XML document into the fields of a declared schema.

Spark's built-in XML reader only supports UTF-8, matches tags by prefixed name at fixed depths, and ignores content
after the root element. Providers guarantee none of this, so tasks parse documents with expat. Values are returned as
strings for Spark to cast.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa

from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)

_EXPAT_ENCODINGS = ("utf-8", "utf-16", "utf-16be", "utf-16le", "iso-8859-1", "us-ascii")
# Leading bytes of the encoding families that expat can't detect (XML 1.0, appendix F).
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF32_LE: "utf-32",
    b"\0\0\0<": "utf-32-be",
    b"<\0\0\0": "utf-32-le",
}
# Other non-ASCII leading bytes, mapped to an encoding that can decode the XML declaration.
_ENCODING_FAMILIES = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
    b"\0<": "utf-16-be",
    b"<\0": "utf-16-le",
    b"\x4c\x6f\xa7\x94": "cp037",
}
# Declared encoding names mapped to their Python codec names.
_ENCODING_ALIASES = {
    "ibm00858": "cp858",
    "ibm01140": "cp1140",
    "iso-10646-ucs-2": "utf-16",
    "iso-8859-8-i": "iso-8859-8",
    "ucs-2": "utf-16",
    "windows-31j": "cp932",
    "windows-874": "cp874",
}
_XML_DECLARATION_PATTERN = re.compile(
    r"""<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
)
_DECLARATION_BYTES = 1024


def parse_document(document: bytes) -> Element | None:
    """Return the root element with entities resolved and namespaces stripped from tags, or None if parsing fails.

    The encoding is detected from the bytes alone. External entities are never fetched, so a document that needs one
    is rejected, as is one whose entities expand it 100-fold and beyond a few megabytes.
    """
    try:
        root = _parse_tree(_decode_if_unsupported(document))
    except (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError):
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def find_first_text(element: Element, tag: str) -> str | None:
    """Return the text of the first element with this tag at any depth, or None if there is no match."""
    for match in element.iter(tag):
        return match.text or ""
    return None


def make_record_reader(schema: pa.StructType) -> Callable[[Element], tuple]:
    """Build a reader that matches schema fields to tags at any depth. Strings take the first match, lists take all."""
    fields = [
        (
            field.name,
            pa.types.is_list(field.type) and make_record_reader(field.type.value_type),
        )
        for field in schema
    ]

    def read_record(element: Element) -> tuple:
        return tuple(
            [
                (
                    list(map(read_item, element.iter(tag)))
                    if read_item
                    else find_first_text(element, tag)
                )
                for tag, read_item in fields
            ]
        )

    return read_record


def _parse_tree(document: bytes | str) -> Element:
    """Parse with ElementTree, falling back to expat on an undefined entity.

    ElementTree's parser is faster, but ignores DOCTYPE declarations made through parameter entities.
    """
    try:
        return ElementTree.fromstring(document)
    except ElementTree.ParseError as error:
        if error.code != expat.errors.codes[expat.errors.XML_ERROR_UNDEFINED_ENTITY]:
            raise

    def reject_entity(name: str | None, *_) -> None:
        raise ValueError(f"the entity {name} isn't defined within the document")

    parser = expat.ParserCreate(namespace_separator="}")
    builder = ElementTree.TreeBuilder()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = reject_entity
    parser.Parse(document, True)
    return builder.close()


def _decode_if_unsupported(document: bytes) -> bytes | str:
    """Return the bytes unchanged if expat supports their encoding, otherwise decode them to a string."""
    if encoding := _ENCODING_SIGNATURES.get(document[:4]):
        return document.decode(encoding)
    family = next(
        (
            encoding
            for prefix, encoding in _ENCODING_FAMILIES.items()
            if document.startswith(prefix)
        ),
        "latin-1",
    )
    declaration = _XML_DECLARATION_PATTERN.match(
        document[:_DECLARATION_BYTES].decode(family, "replace")
    )
    if (
        not declaration
        or (declared_encoding := declaration[1].lower()) in _EXPAT_ENCODINGS
    ):
        return document
    encoding = codecs.lookup(
        _ENCODING_ALIASES.get(declared_encoding, declared_encoding)
    ).name
    # Prefer the detected encoding when it agrees with the declared one, as it also accounts for byte order and BOM.
    return document.decode(family if family.startswith(encoding) else encoding)
