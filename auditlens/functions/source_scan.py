"""Finding functions in C, C++ and Python source text.

This is the per-file helper behind the function metrics job: it tokenises one
file with a single regular expression (comments and string literals first, so
braces and keywords inside them are ignored) and reports every function with
its lines of code, cyclomatic complexity and token count.

* C and C++: a function is a brace block at file level, or inside namespaces,
  ``extern "C"`` blocks and classes, whose opening brace follows a parameter
  list ``name(...)`` (optionally followed by qualifiers such as ``const``, by
  attributes, a trailing return type, old-style parameter declarations or member
  initialisers); it ends at the matching closing brace.  Code outside any
  function is not counted.  Of an ``#if`` with alternatives, those that open or
  close a block on their own are left out, as the first branch does so too.
* Python: a function runs from its ``def`` line to the last following code
  line indented deeper than the ``def``; a line belongs to the innermost
  function that contains it.

Complexity is 1 plus the decision points (McCabe): ``if for while case catch
&& || ?`` in C and C++, ``if elif for while except and or`` in Python.  Lines
of code are lines holding at least one token outside comments.
"""

from __future__ import annotations

import re

# Decision points that add one to cyclomatic complexity.
C_DECISIONS = {"if", "for", "while", "case", "catch", "&&", "||", "?"}
PY_DECISIONS = {"if", "elif", "for", "while", "except", "and", "or"}

# Words that may precede a parenthesised list and a brace without making a function.
C_NOT_FUNCTIONS = {"if", "for", "while", "switch", "catch", "return", "sizeof", "do", "else", "defined"}
# Words allowed between a parameter list and the function body.
C_QUALIFIERS = {"const", "noexcept", "override", "final", "volatile", "throw", "mutable", "__attribute__", "__declspec"}
# Words that open a block which can hold functions.
C_SCOPES = {"namespace", "extern", "class", "struct", "union"}

# The most frequent tokens come first; none of them can begin another kind of token.
_C_TOKEN = re.compile(
    r"""
    [A-Za-z_][A-Za-z0-9_]*+
  | \n
  | [;(){},\[\]]
  | //[^\n]*+ | /\*(?:[^*]|\*(?!/))*+(?:\*/)?
  | "(?:[^"\\\n]|\\.)*+"? | '(?:[^'\\\n]|\\.)*+'?
  | \#[^\n]*+(?:\\\n[^\n]*+)*+
  | \d[\w.]*+
  | && | \|\| | :: | -> | \+\+ | -- | <<= | >>= | << | >> | [<>!=+\-*/%&|^]= | [^\s]
    """,
    re.VERBOSE | re.DOTALL,
)

# Words that begin with r, b, u or f come later, as these letters may also begin a string.
_PY_TOKEN = re.compile(
    r"""
    [AC-EG-QSTV-Zac-eg-qstv-z_][A-Za-z0-9_]*+
  | \n
  | [(){},.;\[\]]
  | \#[^\n]*+
  | [rRbBuUfF]{0,2}(?:\"\"\"(?:[^\\]|\\.)*?(?:\"\"\"|\Z)|'''(?:[^\\]|\\.)*?(?:'''|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?)
  | [A-Za-z_][A-Za-z0-9_]*+
  | \d[\w.]*+
  | \*\*=? | //=? | -> | := | <<=? | >>=? | [<>!=+\-*/%&|^@]= | [^\s\\]
  | \\\n
    """,
    re.VERBOSE | re.DOTALL,
)


# The kind of a token by its first character; all others are operators or numbers.
_WORDS = dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_", "word")
_C_KINDS = _WORDS | {'"': "string", "'": "string", "#": "pre", "/": "slash"}
_PY_KINDS = _WORDS | dict.fromkeys("rRbBuUfF", "prefix") | {'"': "string", "'": "string", "#": "comment", "\\": "cont"}


def _tokens(pattern: re.Pattern, kinds: dict[str, str], text: str) -> list[tuple[str, str, int, int]]:
    """(kind, value, first_line, last_line) for every token outside comments, lines 1-based."""
    line = 1
    out = []
    for value in pattern.findall(text):
        if value == "\n":
            line += 1
            continue
        kind = kinds.get(value[0], "op")
        if kind == "word" or kind == "op":
            out.append((kind, value, line, line))
            continue
        if kind == "slash":
            kind = "comment" if value.startswith(("//", "/*")) else "op"
        elif kind == "prefix":
            kind = "string" if '"' in value or "'" in value else "word"
        end_line = line + value.count("\n")
        if kind != "comment" and kind != "cont":
            out.append((kind, value, line, end_line))
        line = end_line
    return out


def _lines(tokens: list) -> set[int]:
    """Numbers of all lines that the tokens touch."""
    lines = {t[2] for t in tokens}
    for t in tokens:
        if t[3] != t[2]:
            lines.update(range(t[2], t[3] + 1))
    return lines


def c_functions(text: str) -> list[tuple[str, int, int, int, int, int]]:
    """(name, start_line, end_line, nloc, complexity, token_count) of each C/C++ function."""
    toks = _one_branch(_tokens(_C_TOKEN, _C_KINDS, text))
    out = []
    last = -1  # of the block that was read or passed over before
    for brace, end in _blocks(toks):
        if brace <= last:
            continue
        start = _c_signature_start(toks, brace)
        if start is not None:
            body = toks[start : end + 1]
            complexity = 1 + len([t for t in body if t[1] in C_DECISIONS])
            name = "".join(t[1] for t in toks[start : _open_paren(toks, start)])
            out.append((name, toks[start][2], body[-1][3], len(_lines(body)), complexity, len(body)))
            last = end
        elif not _opens_scope(toks, brace):
            last = end
    return out


def _one_branch(tokens: list) -> list:
    """Tokens without directives, and without #else and #elif branches whose braces don't match among themselves."""
    directives = [i for i, t in enumerate(tokens) if t[0] == "pre"]
    if not directives:
        return tokens
    out, alternatives = tokens[: directives[0]], []  # where the innermost alternative branch of each open #if begins, None in a first branch

    def end_branch() -> None:
        begin, depth = alternatives[-1], 0
        if begin is None:
            return
        for t in out[begin:]:
            depth += (t[:2] == ("op", "{")) - (t[:2] == ("op", "}"))
            if depth < 0:
                break
        if depth:
            del out[begin:]

    for i, following in zip(directives, [*directives[1:], len(tokens)]):
        directive = tokens[i][1].lstrip("# \t")
        if directive.startswith("if"):
            alternatives.append(None)
        elif alternatives and directive.startswith(("el", "endif")):
            end_branch()
            alternatives[-1] = len(out)
            if directive.startswith("endif"):
                alternatives.pop()
        out += tokens[i + 1 : following]
    return out


def _opens_scope(toks, brace: int) -> bool:
    """Whether the block at a brace is a namespace, linkage block or class rather than an initialiser or enum."""
    j = brace - 1
    words = set()
    while j >= 0 and toks[j][1] not in (";", "{", "}", "="):
        words.add(toks[j][1])
        j -= 1
    return bool(words & C_SCOPES) and "enum" not in words and (j < 0 or toks[j][1] != "=")


def _blocks(toks) -> list[tuple[int, int]]:
    """Indexes of every opening brace and the one that closes it, in order; a block that stays open ends with the last token."""
    closed, still_open = {}, []
    for i in [i for i, t in enumerate(toks) if t[1] == "{" or t[1] == "}"]:
        if toks[i][1] == "{":
            closed[i] = len(toks) - 1
            still_open.append(i)
        elif still_open:
            closed[still_open.pop()] = i
    return list(closed.items())


def _open_paren(toks, start: int) -> int:
    j = start
    while j < len(toks) and toks[j][1] != "(":
        j += 1
    return j


def _opening(toks, close: int) -> int:
    """Index of the bracket that the one at ``close`` closes, or -1."""
    depth = 0
    for j in range(close, -1, -1):
        if toks[j][0] == "op":
            depth += (toks[j][1] in (")", "}")) - (toks[j][1] in ("(", "{"))
            if depth == 0:
                return j
    return -1


def _before_qualifiers(toks, j: int) -> int:
    while j >= 0 and toks[j][0] == "word" and toks[j][1] in C_QUALIFIERS:
        j -= 1
    return j


def _parameters_end(toks, brace: int) -> int:
    """Index of what ends the signature in front of a brace: past qualifiers, a return type behind '->' or old-style declarations."""
    end = _before_qualifiers(toks, brace - 1)
    if end < 0 or toks[end][1] in (")", "}"):
        return end
    old_style = toks[end][1] == ";"
    j = end
    while j >= 0 and toks[j][1] not in ("->", "(", ")", "{", "}", "=") and (old_style or toks[j][1] != ";"):
        j -= 1
    if j >= 0 and toks[j][1] == "->":
        return _before_qualifiers(toks, j - 1)
    return j if old_style and j >= 0 and toks[j][1] == ")" and toks[j + 1][0] == "word" else end


def _c_signature_start(toks, brace: int):
    """Index of the function name token when the brace opens a function body."""
    j = _parameters_end(toks, brace)
    while j > 0 and toks[j][1] in (")", "}"):
        name = _opening(toks, j) - 1
        if name < 0:
            return None
        if toks[name][1] in C_QUALIFIERS:  # noexcept(...) or throw(...)
            j = _before_qualifiers(toks, name - 1)
            continue
        if name > 0 and toks[name - 1][1] == "operator":
            name -= 1
        if toks[name][0] != "word" or toks[name][1] in C_NOT_FUNCTIONS:
            return None
        start = name - (name > 0 and toks[name - 1][1] == "~")
        # Qualified names such as Class::method start at the class name.
        while start >= 2 and toks[start - 1][1] == "::" and toks[start - 2][0] == "word":
            start -= 2
        before = toks[start - 1][1] if start else ""
        if before == ",":  # a member initialiser, with others before it
            j = start - 2
            continue
        if before == ":":  # the first one, unless the colon ends a label such as public
            end = _before_qualifiers(toks, start - 2)
            if end > 0 and toks[end][1] == ")":
                j = end
                continue
        return start if toks[j][1] == ")" else None
    return None


def py_functions(text: str) -> list[tuple[str, int, int, int, int, int]]:
    """(name, start_line, end_line, nloc, complexity, token_count) of each Python function."""
    toks = _tokens(_PY_TOKEN, _PY_KINDS, text)
    if not toks:
        return []
    raw_lines = text.split("\n")

    # Group tokens into logical lines: a line ends at a newline outside brackets.
    logical = []
    cur = []
    depth = 0
    last_line = None
    for t in toks:
        if cur and depth == 0 and t[2] != last_line:
            logical.append(cur)
            cur = []
        cur.append(t)
        if t[0] == "op":
            if t[1] in "([{":
                depth += 1
            elif t[1] in ")]}":
                depth = max(0, depth - 1)
        last_line = t[3]
    if cur:
        logical.append(cur)

    def indent(line_no: int) -> int:
        s = raw_lines[line_no - 1] if line_no - 1 < len(raw_lines) else ""
        return len(s.expandtabs(8)) - len(s.expandtabs(8).lstrip())

    funcs = []  # [name, indent, start_line, end_line, tokens, complexity, lines]
    stack = []
    for ll in logical:
        first = ll[0]
        ind = indent(first[2])
        while stack and ind <= funcs[stack[-1]][1]:
            stack.pop()
        owner = stack[-1] if stack else None
        is_def = first[1] == "def" or (first[1] == "async" and len(ll) > 1 and ll[1][1] == "def")
        if is_def:
            name_tok = ll[1] if first[1] == "def" else (ll[2] if len(ll) > 2 else ll[-1])
            funcs.append([name_tok[1], ind, first[2], ll[-1][3], 0, 1, set()])
            owner = len(funcs) - 1
            stack.append(owner)
        if owner is not None:
            f = funcs[owner]
            f[3] = max(f[3], ll[-1][3])
            f[4] += len(ll)
            f[5] += len([t for t in ll if t[1] in PY_DECISIONS])
            f[6] |= _lines(ll)
            # Enclosing functions end no earlier than their nested ones.
            for s in stack[:-1]:
                funcs[s][3] = max(funcs[s][3], ll[-1][3])
    return [(f[0], f[2], f[3], len(f[6]), f[5], f[4]) for f in funcs]


def scan(content: bytes | None, language: str) -> list[tuple[str, int, int, int, int, int]]:
    """Functions of one file; undecodable bytes are replaced, unknown languages give none."""
    if content is None:
        return []
    text = bytes(content).decode("utf-8", errors="replace").replace("\r\n", "\n").replace("\r", "\n")
    if language == "python":
        return py_functions(text)
    if language in ("c", "cpp"):
        return c_functions(text)
    return []


_PY_DEF = re.compile(rb"^[ \t]*(?:async[ \t]+)?def[ \t]+\w+[ \t]*\(", re.M)
_C_DIRECTIVE = re.compile(rb"^[ \t]*#[ \t]*(?:include|define|ifn?def)\b", re.M)
_PY_HINT = re.compile(rb"^[ \t]*(?:def|class)[ \t]+\w+[^\n]*:[ \t]*(?:#[^\n]*)?\r?$", re.M)
_C_HINT = re.compile(rb"\)\s*\{|#include|;\s*$", re.M)


def sniff_language(content: bytes | None) -> str:
    """'python' or 'c' for content whose path is unknown; 'other' for binary or neither."""
    if content is None:
        return "other"
    b = bytes(content)
    if b"\x00" in b:
        return "other"
    if _PY_DEF.search(b) and not _C_DIRECTIVE.search(b):
        return "python"
    if _PY_HINT.search(b) and not _C_HINT.search(b):
        return "python"
    if _C_HINT.search(b):
        return "c"
    return "other"
