"""A lenient HTML tree builder that infers omitted optional tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dir", "menu", "ol", "ul"}
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "tfoot", "thead"}
BLOCKS = {
    *HEADINGS,
    *LISTS,
    *"address article aside blockquote center dd details dialog div dl dt fieldset".split(),
    *"figcaption figure footer form header hgroup hr legend li listing main nav p pre".split(),
    *"search section summary table xmp".split(),
}
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN = {"math", "svg"}
_TABLE_PARTS = {"caption", "colgroup", "tr", *CELLS, *ROW_GROUPS}
_TABLE_SCOPE = {"table", "template"}
_SCOPE = {"button", "caption", "object", *CELLS, *_TABLE_SCOPE}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, {"select"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, ({"caption", "colgroup", *CELLS}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Element(NamedTuple):
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict
    children: list


def parse(markup: str) -> Element:
    """Parse HTML into a tree. Accepts any string; comments and unmatched end tags are dropped."""
    stack = [Element("", {}, [])]
    for token in _tokenize(markup):
        if isinstance(token, str):
            stack[-1].children.append(token)
        elif token[1] is None:
            _handle_end_tag(stack, token[0])
        else:
            _handle_start_tag(stack, *token)
    return stack[0]


def _tokenize(markup: str) -> Iterator[str | tuple[str, str | None]]:
    """Yield text, start tags as ``(name, attribute text)`` and end tags as ``(name, None)``."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield _unescape(markup[pos : match.start()])
        pos, (slash, name, attributes) = match.end(), match.groups()
        if name is None:
            continue
        tag = name.lower()
        yield tag, None if slash else attributes
        if tag in _RAW_TEXT and not slash and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                markup, pos
            )
            content = markup[pos : end_match.start()]
            pos = end_match.start()
            yield _unescape(content) if tag == "textarea" else content
    yield _unescape(markup[pos:])


def _unescape(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to nine significant digits, which is already outside the
    Unicode range.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:9]}", text)
    )


def _handle_start_tag(stack: list[Element], tag: str, attribute_text: str) -> None:
    # <head> can be skipped: head content is hidden anywhere, and other content implies <body>.
    if tag == "head" or (
        tag in _TABLE_PARTS and all(ancestor.tag != "table" for ancestor in stack)
    ):
        return
    if tag in BLOCKS:
        _close_element(stack, {"p"}, _SCOPE)
    if tag in _IMPLIED_ENDS:
        while _close_element(stack, *_IMPLIED_ENDS[tag]):
            pass
    if tag in CELLS and stack[-1].tag in ("table", *ROW_GROUPS):
        _handle_start_tag(stack, "tr", "")
    if len(stack) > _MAX_DEPTH:
        stack.pop()
    attributes = reversed(_ATTRIBUTE.findall(attribute_text))
    element = Element(
        tag, {name.lower(): "".join(value) for name, *value in attributes}, []
    )
    stack[-1].children.append(element)
    stack.append(element)
    self_closing = attribute_text.endswith("/") and (
        tag in _RAW_TEXT or any(ancestor.tag in _FOREIGN for ancestor in stack)
    )
    if tag in _VOID or self_closing:
        stack.pop()


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if tag in ("body", "html"):
        return
    if tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
        _close_element(stack, {tag}, _TABLE_SCOPE)
    elif tag in BLOCKS or tag in _SCOPE:
        if (
            not _close_element(stack, HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
            and tag == "p"
        ):
            stack[-1].children.append(Element(tag, {}, []))
    elif tag == "br":
        _handle_start_tag(stack, tag, "")
    else:
        _close_inline_element(stack, tag)


def _close_inline_element(stack: list[Element], tag: str) -> None:
    """Close an inline element, leaving any block elements nested inside it open."""
    original_stack = list(stack)
    if _close_element(stack, {tag}, _SCOPE):
        stack.extend(
            element for element in original_stack[len(stack) :] if element.tag in BLOCKS
        )


def _close_element(
    stack: list[Element], tags: set[str], boundary_tags: set[str]
) -> bool:
    """Close the innermost in-scope element matching ``tags`` and return whether one was found."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in boundary_tags:
            break
    return False
