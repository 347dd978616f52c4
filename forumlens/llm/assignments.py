"""Read source code, configuration and markup as a sequence of names and the literals assigned to them.

The lexer looks for targets: a name, with its declared type if it has one, and an
assignment operator. Behind a target it reads one value by the rules of literals:

* strings in single, double, triple or back quotes, with escapes and prefixes;
* strings joined by an operator, by standing on consecutive lines or in parentheses;
* blocks of indented text after ``name: |`` or ``name: >``;
* bare words, continued over lines by a backslash;
* lists of values for lists of names (``user, key = "a", "b"``).

Elements (``<name>literal</name>``) and entries (``name: x, value: literal``) give
pairs too, and a quoted value is searched for assignments of its own, as in
connection strings. Every rule reads on from where the last one stopped, so the
time for a text grows with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# One type: qualified, generic, an array, a pointer, a reference or optional. Once read, it isn't read in another
# way, and its arguments end at a single colon, so that the time for a text grows with its length only.
TYPE = (rf"""(?>[&*]*(?:'\w+[ \t]+)?(?:\[\w*\])*\*?[A-Za-z_][\w.]*(?:::\w+)*"""
        rf"""(?:\[(?:[^\]\n=:]|::)*+\]+|<(?:[^>\n=:]|::)*+>+|\([\d, ]*\))?[?!]?(?:\[\])*)""")
DECLARED = (rf"""(?:\[\d*\]|[?!]?[ \t]*:[ \t]*(?:mut[ \t]+)?["']?{TYPE}["']?(?:[ \t]*\|[ \t]*{TYPE})*+(?=[ \t]*=(?![=>]))"""
            # Without a colon the type comes last only after "var", or if it is one that is never a name.
            r"""|[ \t]+(?:\*?string|\[\](?:byte|rune|string)|(?i:as[ \t]+string|n?(?:var)?char[ \t]*\(\w+\)))(?=[ \t]*=(?!=)))?""")
TARGET = (rf"""(?<![\w.$-])(?:var[ \t]+(?P<typed>\w+)[ \t]+[*\[\]\w.]++(?=[ \t]*=(?!=))|(?P<name>[A-Za-z_$][\w.$-]*+){DECLARED})"""
          r"""(?:["'\]]*+|\)(?=[ \t]*=(?![=>])))[ \t]*(?P<operator>:=|=>|=(?!=)|:(?!:|//))[ \t]*""")
ELEMENT = r"""<(?P<tag>[A-Za-z_][\w.:-]*+)(?P<attributes>[^<>]*+)>(?P<content>[^<>]++)</(?P=tag)\s*>"""
LEXEME = re.compile(f"{ELEMENT}|{TARGET}")
PREFIX = r"(?:(?<!\w)[bBfFrRuU]{1,2})?"
STRING = re.compile(PREFIX + r'''(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|\'\'\'((?:[^'\\]|\\.|'(?!\'\'))*+)\'\'\''''
                    r'''|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`)''', re.S)
# A value may be wrapped in parentheses or in a call that only converts it.
WRAPPED = re.compile(r"(?:\b(?:String(?:::from)?|str|bytes|bytearray|Buffer\.from|SecretStr)[ \t]*)?\(\s*")
NEXT_LINE = re.compile(rf"""\\?\r?\n[ \t]+(?={PREFIX}["'`])""")
JOINT = re.compile(rf"""(?:[ \t]*(?:\+|\.\.?|&)\s*|\s*\\?\n[ \t]+(?:(?:\+|\.\.?|&)[ \t]*)?)(?={PREFIX}["'`])""")
JOINT_WRAPPED = re.compile(rf"""(?:\s|(?:\#|//)[^\n]*\n)*+(?:(?:\+|\.\.?|&)\s*)?(?={PREFIX}["'`])""")
ASSIGNED = re.compile(r"[ \t]*(?::|=(?!=))")
WORD = r"""[^\s"'`,;(){}\[\]<>]+"""
BARE = re.compile(rf"{WORD}(?:(?<=\\)\r?\n[ \t]*{WORD})*")
BLOCK = re.compile(r"[|>][+-]?\d?[+-]?[ \t]*(?:#[^\n]*)?\r?\n")
LINE = re.compile(r"([ \t]*)([^\n]*)(?:\n|\Z)")
COMMA = re.compile(r"[ \t]*,[ \t]*")
NAME_MARKS = ascii_letters + digits + "_.$"
CONTINUED = re.compile(r"\\\r?\n[ \t]*")
LABEL = re.compile(r"""\b(?:name|key|id)\s*=\s*["']([^"']*)""")


class Pair(NamedTuple):
    name: str
    start: int  # where the value is in the text, quotes excluded
    end: int
    value: str  # what the literal says, its parts joined
    bare: bool  # a word without quotes, which may be the name of a constant


def read_pairs(text: str) -> Iterator[Pair]:
    """All names of a text with their literals, in the order of the text."""
    label = None  # what the entry now read is called
    for pair in _read(text, 0, len(text), True):
        if pair.name.lower() == "value" and label:
            pair = pair._replace(name=label)
        label = pair.value if pair.name.lower() in ("name", "key") else None
        yield pair


def _read(text: str, at: int, end: int, outermost: bool) -> Iterator[Pair]:
    while found := LEXEME.search(text, at, end):
        if found["tag"]:
            label = LABEL.search(found["attributes"])
            name = found["tag"] + (f".{label[1]}" if label else "")
            content = found["content"]
            start = found.start("content") + len(content) - len(content.lstrip())
            yield Pair(name, start, start + len(content.strip()), content.strip(), False)
            at = found.end()
            continue
        name = found["name"] or found["typed"]
        names = [*_names_before(text[at:found.start()]), name] if found["operator"] in ("=", ":=") else [name]
        value = _block(text, found, end) if found["operator"] == ":" else None
        values = [value or _value(text, found.end(), end)]
        while values[-1] and len(values) < len(names) and (comma := COMMA.match(text, values[-1].end + _closing(text, values[-1]), end)):
            values.append(_value(text, comma.end(), end))
        if len(values) < len(names) or not values[-1]:
            names, values = [name], values[:1]
        at = found.end()
        for name, value in zip(names, values):
            if not value:
                break
            yield value._replace(name=name)
            if value.bare and ASSIGNED.match(text, value.end, end):
                break  # the value is itself a target, as in a = b = "c"
            if outermost and not value.bare and ("=" in value.value or ":" in value.value):
                yield from _read(text, value.start, value.end, False)
            at = value.end


def _names_before(between: str) -> list[str]:
    """Names that share an assignment with the one that follows ``between``."""
    names: list[str] = []
    parts = between[between.rfind("\n") + 1:].split(",")
    if parts.pop().strip():
        return names
    for part in map(str.strip, reversed(parts)):
        last = part[len(part.rstrip(NAME_MARKS)):]
        if not last or last[0] in digits:
            return []
        names.append(last)
        if last != part:
            break
    return names[::-1]


def _closing(text: str, value: Pair) -> int:
    """Length of the quotes behind a value."""
    return 0 if value.bare else 3 if text[value.end:value.end + 3] in ('"""', "'''") else 1


def _value(text: str, at: int, end: int) -> Pair | None:
    """The literal that starts at ``at``, still without a name."""
    wrapped = WRAPPED.match(text, at, end)
    if opening := wrapped or NEXT_LINE.match(text, at, end):
        at = opening.end()
    joint, parts, start, stop = JOINT_WRAPPED if wrapped else JOINT, [], at, at
    while part := STRING.match(text, at, end):
        if (parts or opening) and ASSIGNED.match(text, part.end(), end):
            break  # the next key, not a part of this value
        parts.append(part[part.lastindex])
        start, stop = start if len(parts) > 1 else part.start(part.lastindex), part.end(part.lastindex)
        if not (gap := joint.match(text, part.end(), end)):
            break
        at = gap.end()
    if parts:
        return Pair("", start, stop, CONTINUED.sub("", "".join(parts)), False)
    if not opening and (word := BARE.match(text, at, end)):
        return Pair("", *word.span(), CONTINUED.sub("", word[0]), True)
    return None


def _block(text: str, target: re.Match, end: int) -> Pair | None:
    """Indented lines below ``name: |``."""
    if not (opening := BLOCK.match(text, target.end(), end)):
        return None
    indent = target.start() - text.rfind("\n", 0, target.start()) - 1
    at = start = stop = opening.end()
    lines = []
    while at < end and (line := LINE.match(text, at, end)) and (len(line[1]) > indent or not line[2].strip()):
        if line[2].strip():
            start, stop = start if lines else line.start(2), line.end(2)
            lines.append(line[2])
        at = line.end()
    return Pair("", start, stop, "\n".join(lines), False) if lines else None
