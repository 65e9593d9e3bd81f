"""Strict parsing of JSON and XML payloads. The entire body must be well-formed.

Spark's parsers stop after the first complete value and ignore trailing content. Both checks below
therefore insert a sentinel at the end of the body and accept the body only if the parser reaches it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once

_END_SENTINEL = "railtide_end_of_body"
_CORRUPT_RECORD = "railtide_broken_body"

# Repeated groups use possessive quantifiers (*+). Java's regex engine recurses for other quantifiers, which would
# overflow the stack on a long body. PI stands for processing instruction.
_XML_COMMENT_OR_PI = r"(?><!--.*?--|<\?.*?\?(?=>))>"
# Markup that may contain tag-like text: comments, processing instructions, CDATA and DOCTYPE.
_XML_NON_ELEMENT_MARKUP = (
    rf"(?s){_XML_COMMENT_OR_PI}|<!\[CDATA\[.*?\]\]>|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>"
)
_XML_PADDING = rf"(?:[ \t\r\n]++|{_XML_COMMENT_OR_PI})*+"
_XML_LAST_END_TAG = rf"(?s)</[^<>]*+>{_XML_PADDING}\z"
_XML_EMPTY_ROOT = rf"(?s)\A\ufeff?{_XML_PADDING}<[^/<][^<]*/>{_XML_PADDING}\z"
_XML_VALUE = r"""(?:"[^"]*+"|'[^']*+')"""
_XML_ATTRIBUTE = rf"(?:\s++[^\s=<>/]++\s*+=\s*+{_XML_VALUE})"
# Spark's parser does not validate the syntax of the XML declaration.
_XML_MALFORMED_DECLARATION = (
    r"""\A\ufeff?<\?(?i:xml)(?=[\s?])(?!(?<=xml)_+version_*=_*(["'])1\.[0-9]+\1"""
    r"""(?:_+encoding_*=_*(["'])[A-Za-z][\w.-]*\2)?(?:_+standalone_*=_*(["'])(?:yes|no)\3)?_*\?>)"""
).replace("_", r"[ \t\r\n]")

# A *simple* document has only shallowly nested elements with basic attributes: no text, escapes or DOCTYPE.
_SIMPLE_XML_MAX_DEPTH = 4
_SIMPLE_XML_NAME = r"[A-Za-z]\w*+"
_SIMPLE_XML_VALUE = r'"[^"<>&\x00-\x1f\ufffe\uffff]*+"'
_SIMPLE_XML_PADDING = r"(?:[ \t\r\n]++|<!--[\w ]*+-->)*+"
_SIMPLE_XML_PROLOG = (
    rf'\A(?:<\?xml version="1\.0"(?: encoding="(?i:UTF-8)")?\?>)?{_SIMPLE_XML_PADDING}'
)


def parse_json_document(body: Column) -> Column:
    """Parse the body for ``extract_json_path``. Return null unless it is exactly one well-formed JSON value.

    With ``REQUIRED_SETTINGS`` applied to the session, duplicate keys resolve to the last value. The sentinel is the
    body's own hash, which the body cannot contain.
    """
    sentinel = F.xxhash64(body)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return evaluate_once(
        parsed,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel, pair
        ),
    )


def extract_json_path(
    document: Column, path: str, data_type: str = "variant"
) -> Column:
    """Extract a path such as ``.departures[0]`` from a ``parse_json_document`` result; null on a type mismatch."""
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def is_json_container(body: Column) -> Column:
    """Check whether the body is a single well-formed JSON array or object."""
    return body.rlike(r"\A\s*[\[{]") & parse_json_document(body).isNotNull()


def is_json_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON ``null``."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer, otherwise null. Both ``"60"`` and ``60.0`` are rejected."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def is_well_formed_xml(body: Column) -> Column:
    """Check whether the body is exactly one well-formed XML document.

    Nearly all bodies are simple and take a regex fast path that avoids the startup cost of Spark's XML parser. The
    rest fall back to the parser, which rejects more than 1,000 nesting levels or 1,000 attributes per element.
    """
    with_sentinel = F.regexp_replace(
        F.ltrim(body, F.lit("\ufeff")),
        _XML_LAST_END_TAG,
        f"<{_END_SENTINEL}>1</{_END_SENTINEL}>$0",
    )
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT_RECORD}
    is_fully_parsed = evaluate_once(
        F.from_xml(
            with_sentinel, f"{_END_SENTINEL} string, {_CORRUPT_RECORD} string", options
        ),
        lambda root: root[_CORRUPT_RECORD].isNull()
        & (root[_END_SENTINEL].isNotNull() | body.rlike(_XML_EMPTY_ROOT)),
    )
    is_simple = body.rlike(
        rf"{_SIMPLE_XML_PROLOG}{_simple_element_pattern(_SIMPLE_XML_MAX_DEPTH)}\z"
    )
    return body.isNotNull() & (
        is_simple | (~body.rlike(_XML_MALFORMED_DECLARATION) & is_fully_parsed)
    )


def first_xml_element(
    body: Column, tag: str, attributes: Sequence[str], having: str | None = None
) -> Column:
    """Extract the attributes of the first ``tag`` element at any depth below the root, as a struct of strings.

    If ``having`` is set, only elements with a non-empty value for that attribute match. The result is null if no
    element matches or the body is malformed. The start tag is located by regex because a schema cannot match at
    arbitrary depth and ``xpath`` fails the task on malformed XML.
    """
    lookahead = (
        rf"""(?={_attribute_prefix_pattern(having)}(?:"[^"]|'[^']))""" if having else ""
    )
    pattern = rf"(?s)\A[^<]*+<.*?(<{tag}(?=[\s/>]){lookahead}{_XML_ATTRIBUTE}*+)"

    def parse_attributes(start_tag: Column) -> Column:
        quoted = [
            F.regexp_extract(
                start_tag,
                rf"\A<{tag}{_attribute_prefix_pattern(name)}({_XML_VALUE})",
                1,
            )
            for name in attributes
        ]
        values = [
            evaluate_once(text, _parse_attribute_value).alias(name)
            for name, text in zip(attributes, quoted)
        ]
        return F.when((start_tag != "") & is_well_formed_xml(body), F.struct(*values))

    has_non_element_markup = body.contains("<!") | body.contains("<?")
    elements = F.when(
        has_non_element_markup, F.regexp_replace(body, _XML_NON_ELEMENT_MARKUP, "")
    ).otherwise(body)
    return evaluate_once(F.regexp_extract(elements, pattern, 1), parse_attributes)


def _simple_element_pattern(depth: int) -> str:
    """Build a regex for a simple element with balanced tags and unique attributes, plus any trailing padding."""
    attribute = rf" (?<attribute{depth}>{_SIMPLE_XML_NAME})={_SIMPLE_XML_VALUE}(?![^>]*? \k<attribute{depth}>=)"
    children = rf"(?:{_simple_element_pattern(depth - 1)})*+" if depth > 1 else ""
    rest = rf"(?:/>|>{_SIMPLE_XML_PADDING}{children}</\k<tag{depth}>>)"
    return rf"<(?<tag{depth}>{_SIMPLE_XML_NAME})(?:{attribute})*+{rest}{_SIMPLE_XML_PADDING}"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex that matches from the end of a start tag's name up to the attribute's opening quote."""
    name_pattern = rf"\s++{attribute}\s*+=\s*+"
    return rf"(?:(?!{name_pattern}){_XML_ATTRIBUTE})*+{name_pattern}"


def _parse_attribute_value(quoted: Column) -> Column:
    """Unquote an attribute value, or return null if it is missing. The XML parser handles escapes and line breaks."""
    element = F.concat(F.lit("<a value="), quoted, F.lit("/>"))
    decoded = F.from_xml(
        element, "_value string", {"ignoreSurroundingSpaces": "false"}
    )["_value"]
    raw_value = quoted.substr(F.lit(2), F.length(quoted) - 2)
    return F.when(quoted.rlike(r"[&\t\r\n]"), decoded).when(quoted != "", raw_value)
