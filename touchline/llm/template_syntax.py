"""Parser for chat templates, written in a small Jinja-like language that can only access its own variables.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} text that the model is trained to generate {% endgeneration %}

Expressions support strings, integers, ``true`` and ``false``, variables, ``message.role`` or ``message['role']``,
filters after ``|``, ``a if test else b``, and the operators in :data:`PRECEDENCE`. Function calls and other loops
are not supported. A ``-`` inside a delimiter strips the whitespace on that side.
"""

import re
from dataclasses import dataclass

PRECEDENCE = {
    "or": 1,
    "and": 2,
    "not": 3,
    "+": 5,
    "-": 5,
    "~": 5,
    "%": 6,
} | dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in"), 4)

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"""(\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'"])*?\}}\}}|\{{%(?:{_STRING}|[^'"])*?%\}})""",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """Raised when a template cannot be compiled."""


@dataclass(frozen=True)
class Node:
    """A node in the abstract syntax tree (AST).

    Expression kinds are ``constant``, ``variable``, ``apply`` (an operator or filter) and ``choice``.
    Statement kinds are ``output``, ``block``, ``choice``, ``set``, ``loop`` and ``generation``.
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse template source into an AST."""
    parts = _TAG.split(source)
    for index in range(1, len(parts), 2):
        if parts[index][2] == "-":
            parts[index - 1] = parts[index - 1].rstrip()
        if parts[index][-3] == "-":
            parts[index + 1] = parts[index + 1].lstrip()
    if any(re.search(r"\{[{%#]", text) for text in parts[::2]):
        raise TemplateError("a tag is never closed")
    return _parse_block(iter(enumerate(parts)))[0]


def _parse_block(
    parts, *end_keywords: str
) -> tuple[Node, str | None, "_Tokens | None"]:
    """Parse up to one of ``end_keywords``. Return the block, the matched keyword and its tag's remaining tokens."""
    statements = []
    for index, part in parts:
        if index % 2 == 0:
            statements.append(Node("output", children=(Node("constant", part),)))
        elif part[1] != "#":
            tokens = _Tokens(part[2:-2].removeprefix("-").removesuffix("-"))
            if part[1] == "{":
                statements.append(Node("output", children=(tokens.last_expression(),)))
            elif (keyword := tokens.name()) in end_keywords:
                if keyword != "elif":
                    tokens.end()
                return Node("block", children=tuple(statements)), keyword, tokens
            else:
                statements.append(_parse_statement(keyword, tokens, parts))
    if end_keywords:
        raise TemplateError(f"expected {end_keywords[-1]}")
    return Node("block", children=tuple(statements)), None, None


def _parse_statement(keyword: str, tokens: "_Tokens", parts) -> Node:
    match keyword:
        case "if":
            condition = tokens.last_expression()
            body, end_keyword, remaining_tokens = _parse_block(
                parts, "elif", "else", "endif"
            )
            if end_keyword == "elif":
                return Node(
                    "choice",
                    children=(
                        condition,
                        body,
                        _parse_statement("if", remaining_tokens, parts),
                    ),
                )
            else_body = (
                _parse_block(parts, "endif")[0]
                if end_keyword == "else"
                else Node("block")
            )
            return Node("choice", children=(condition, body, else_body))
        case "for":
            name = tokens.name()
            tokens.expect("in", "messages")
            tokens.end()
            return Node("loop", name, (_parse_block(parts, "endfor")[0],))
        case "set":
            name = tokens.name()
            tokens.expect("=")
            return Node("set", name, (tokens.last_expression(),))
        case "generation":
            tokens.end()
            return Node(
                "generation", children=(_parse_block(parts, "endgeneration")[0],)
            )
    raise TemplateError(f"unexpected tag {keyword}")


class _Tokens:
    """Token stream for a single tag. Expressions are parsed by precedence climbing."""

    def __init__(self, text: str):
        self._text = text
        self._left = ["", *reversed(_TOKEN.findall(text))]

    def name(self) -> str:
        self._require(self._left[-1].isidentifier(), "a name")
        return self._left.pop()

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            self._require(self._accept(token), token)

    def end(self) -> None:
        self._require(self._left == [""], "the end of the tag")

    def last_expression(self) -> Node:
        node = self._expression()
        self.end()
        return node

    def _require(self, condition: bool, expected: str) -> None:
        if not condition:
            raise TemplateError(
                f"expected {expected} at {self._left[-1]!r} in {self._text.strip()!r}"
            )

    def _accept(self, token: str) -> bool:
        return self._left[-1] == token and bool(self._left.pop())

    def _expression(self) -> Node:
        node = self._operation(1)
        if not self._accept("if"):
            return node
        condition = self._operation(1)
        else_expr = self._expression() if self._accept("else") else Node("constant", "")
        return Node("choice", children=(condition, node, else_expr))

    def _operation(self, min_precedence: int) -> Node:
        node = (
            Node("apply", "not", (self._operation(PRECEDENCE["not"]),))
            if self._accept("not")
            else self._operand()
        )
        while self._accept("|"):
            node = Node("apply", f"|{self.name()}", (node,))
        while (
            self._left[-1] != "not"
            and (precedence := PRECEDENCE.get(self._left[-1], 0)) >= min_precedence
        ):
            node = Node(
                "apply", self._left.pop(), (node, self._operation(precedence + 1))
            )
        return node

    def _operand(self) -> Node:
        token = self._left[-1]
        if self._accept("("):
            node = self._expression()
            self.expect(")")
            return node
        if len(token) > 1 and token[0] in "'\"":
            text = re.sub(
                r"\\(.)",
                lambda m: _ESCAPES.get(m[1], m[1]),
                self._left.pop()[1:-1],
                flags=re.DOTALL,
            )
            return Node("constant", text)
        if token.isdecimal():
            return Node("constant", int(self._left.pop()))
        name = self.name()
        if name in ("true", "false"):
            return Node("constant", name == "true")
        if self._accept("."):
            name = f"{name}.{self.name()}"
        elif self._accept("["):
            field = self._operand()
            self._require(
                field.kind == "constant" and self._accept("]"), "a quoted field name"
            )
            name = f"{name}.{field.value}"
        return Node("variable", name)
