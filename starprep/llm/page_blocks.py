"""Text blocks of web pages: what stands between block-level tags, with the open tags around it."""

from __future__ import annotations

import html
import re

#: Elements whose content is no text of the page.
_RAW = "script|style|noscript|template|textarea|svg|math|iframe|object|select"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>|[^<]+|<""",
    re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of every block with text, in page order.

    The path holds the open elements, each with its class, id and role names behind it.  References
    are decoded and white space becomes single spaces.  Unclosed and misnested tags are tolerated.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((path, text))

    for token in _TOKEN.finditer(page or ""):
        raw, end, name, attributes = token.groups()
        if raw:
            continue
        if not name:
            text = token[0]
            if text == "<" or text[0] != "<":
                if not parts or not "".join(parts).strip():
                    path = stack[-1][1] if stack else ()
                parts.append(text)
            continue
        name = name.lower()
        if name not in _INLINE:
            close_block()
        elif name in ("br", "img"):
            parts.append(" ")
        if name in _VOID:
            continue
        if end:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        else:
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") and name in (open_names := [x[0] for x in stack[-4:]]):
                del stack[len(stack) - len(open_names) + open_names.index(name):]
            named = tuple(w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m).lower()) if w) if "=" in attributes else ()
            stack.append((name, (stack[-1][1] if stack else ()) + (name, *("." + w for w in named))))
    close_block()
    return found
