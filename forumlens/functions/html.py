"""An HTML parser that takes any markup.

Python's parser stops with an error at some declarations and numbers that real pages contain.  One such page must not
end a job over millions of others.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Character references of eight digits or more; most stand for no character.
LONG_REFERENCE = re.compile(r"&#(?:[xX]([0-9a-fA-F]{8,})|([0-9]{8,}));?")


def _short_reference(found: re.Match) -> str:
    digits, mark = (found[1], "x") if found[1] else (found[2], "")
    digits = digits.lstrip("0") or "0"
    return f"&#{mark}{digits};" if len(digits) < 8 else "�"


class TolerantParser(HTMLParser):
    """``html.parser.HTMLParser`` that reads ``<![...>`` as a comment up to the next ``>``, as browsers do, whatever is in it,
    lets an open comment go on to the end, and replaces references to impossible characters."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def parse_whole(self, html: str | None) -> None:
        self.feed(LONG_REFERENCE.sub(_short_reference, html or ""))
        self.close()

    def parse_comment(self, i, report=1):
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)
