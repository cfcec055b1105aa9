"""Chat template compiler: folds constants in the AST, checks names and types, and generates closures.

A compiled template always terminates without error on any conversation. Its only loop iterates over the messages,
its values are strings, integers and booleans, and dotted names are scope keys, never Python attribute lookups.
"""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from touchline.llm.template_syntax import Node, TemplateError, parse

_ORDERED = {(int, int): bool, (str, str): bool}

# Maps each operator or filter to (function, result type). The type is either fixed or keyed by allowed operand types.
_OPERATIONS = {
    "or": (lambda a, b: bool(a or b), bool),
    "and": (lambda a, b: bool(a and b), bool),
    "not": (operator.not_, bool),
    "==": (operator.eq, bool),
    "!=": (operator.ne, bool),
    "<": (operator.lt, _ORDERED),
    "<=": (operator.le, _ORDERED),
    ">": (operator.gt, _ORDERED),
    ">=": (operator.ge, _ORDERED),
    "in": (lambda substring, text: substring in text, {(str, str): bool}),
    "+": (operator.add, {(int, int): int, (str, str): str}),
    "-": (operator.sub, {(int, int): int}),
    "%": (operator.mod, {(int, int): int}),
    "~": (lambda a, b: f"{a}{b}", str),
    "|trim": (str.strip, {(str,): str}),
    "|upper": (str.upper, {(str,): str}),
    "|lower": (str.lower, {(str,): str}),
    "|capitalize": (str.capitalize, {(str,): str}),
    "|length": (len, {(str,): int}),
}
_CASE_FILTERS = ("|upper", "|lower", "|capitalize")
_LOOP_TYPES = {
    "loop.index0": int,
    "loop.index": int,
    "loop.length": int,
    "loop.first": bool,
    "loop.last": bool,
}


def fold(node: Node, constants: Mapping[str, object]) -> Node:
    """Constant-fold the AST: inline constants, evaluate constant operations and branches, and merge adjacent text."""
    if node.kind == "variable" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind == "set" and node.value in constants:
        raise TemplateError(f"{node.value} is a constant")
    children = tuple(fold(child, constants) for child in node.children)
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node(
            "constant",
            _Compiler(str).expression(replace(node, children=children), {})[0]({}),
        )
    if node.kind == "choice" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind != "block":
        return replace(node, children=children)
    statements = []
    for statement in (
        inner
        for child in children
        for inner in (child.children if child.kind == "block" else [child])
    ):
        text = _literal_text(statement)
        if text and statements and (previous_text := _literal_text(statements[-1])):
            statements[-1] = Node(
                "output", children=(Node("constant", previous_text + text),)
            )
        elif text != "":
            statements.append(statement)
    return Node("block", children=tuple(statements))


def _literal_text(statement: Node) -> str | None:
    is_literal = statement.kind == "output" and statement.children[0].kind == "constant"
    return str(statement.children[0].value) if is_literal else None


class _Page:
    """Accumulates rendered text and the spans covered by the loss mask."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _Compiler:
    """Compiles AST nodes to closures. ``types`` maps the variables definitely assigned at a node to their types."""

    def __init__(self, reescape: Callable[[str], str]):
        self._escape_again = reescape

    def expression(
        self, node: Node, types: dict[str, type]
    ) -> tuple[Callable[[dict], object], type]:
        if node.kind == "constant":
            value = node.value
            return lambda scope: value, type(value)
        if node.kind == "variable":
            if node.value not in types:
                raise TemplateError(f"{node.value} is not defined here")
            return operator.itemgetter(node.value), types[node.value]
        operands, operand_types = zip(
            *(self.expression(child, types) for child in node.children), strict=True
        )
        if node.kind == "choice":
            if operand_types[1] is not operand_types[2]:
                raise TemplateError("both sides of a choice must have one type")
            condition, then_fn, else_fn = operands
            return (
                lambda scope: then_fn(scope) if condition(scope) else else_fn(scope),
                operand_types[1],
            )
        function, result_type = _OPERATIONS.get(node.value, (None, {}))
        result_type = (
            result_type.get(operand_types)
            if isinstance(result_type, dict)
            else result_type
        )
        if result_type is None:
            raise TemplateError(
                f"there is no {node.value} for {' and '.join(t.__name__ for t in operand_types)}"
            )
        if node.value == "%" and not (
            node.children[1].kind == "constant" and node.children[1].value
        ):
            raise TemplateError("% needs a constant divisor other than zero")
        first = operands[0]
        last = operands[-1]
        reescape = self._escape_again
        if node.value in _CASE_FILTERS:
            # Re-escape because changing case could turn safe text into a control string.
            return lambda scope: reescape(function(first(scope))), result_type
        if len(operands) == 1:
            return lambda scope: function(first(scope)), result_type
        return lambda scope: function(first(scope), last(scope)), result_type

    def statement(
        self, node: Node, types: dict[str, type]
    ) -> Callable[[dict, _Page], None]:
        match node.kind:
            case "output":
                evaluate, _ = self.expression(node.children[0], types)
                return lambda scope, buffer: buffer.write(str(evaluate(scope)))
            case "set":
                name, (evaluate, value_type) = node.value, self.expression(
                    node.children[0], types
                )
                if types.setdefault(name, value_type) is not value_type:
                    raise TemplateError(f"{name} cannot change its type")
                return lambda scope, buffer: scope.update({name: evaluate(scope)})
            case "choice":
                condition, _ = self.expression(node.children[0], types)
                then_types, else_types = dict(types), dict(types)
                then_fn = self.statement(node.children[1], then_types)
                else_fn = self.statement(node.children[2], else_types)
                types.update(then_types.items() & else_types.items())
                return lambda scope, buffer: (then_fn if condition(scope) else else_fn)(
                    scope, buffer
                )
            case "generation":
                return _with_loss_mask(self.statement(node.children[0], types))
            case "block":
                return _chain_steps(
                    [self.statement(child, types) for child in node.children]
                )
        raise TemplateError(
            "the loop over the messages cannot stand within another tag"
        )


def _with_loss_mask(
    body: Callable[[dict, _Page], None],
) -> Callable[[dict, _Page], None]:
    def run(scope: dict, buffer: _Page) -> None:
        start = buffer.length
        n_prior_spans = len(buffer.spans)
        body(scope, buffer)
        buffer.spans[n_prior_spans:] = [(start, buffer.length)]

    return run


def _chain_steps(
    steps: list[Callable[[dict, _Page], None]],
) -> Callable[[dict, _Page], None]:
    def run(scope: dict, buffer: _Page) -> None:
        for step in steps:
            step(scope, buffer)

    return run


class ChatTemplate:
    """A compiled template (see :mod:`touchline.llm.template_syntax`) with exactly one loop over the messages.

    ``constants`` are read-only variables such as ``bos_token``. Roles and content are escaped before rendering
    so they cannot contain the ``control_strings`` that delimit turns: backslashes are doubled, and a backslash is
    inserted after the first character of each control string. Besides the message's ``role`` and ``content``,
    the loop exposes ``loop.index0``, ``loop.index``, ``loop.length``, ``loop.first`` and ``loop.last``.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, str | int] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string needs two characters or more, and no backslash"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._unsafe = re.compile("|".join([r"\\", *control_patterns]))
        self.tree = fold(parse(source), constants or {})
        statements = self.tree.children
        loop_indices = [
            index
            for index, statement in enumerate(statements)
            if statement.kind == "loop"
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a chat template needs exactly one loop over the messages, outside any other tag"
            )
        compiler = _Compiler(lambda text: self.escape(self.unescape(text)))
        types = {}
        loop = statements[loop_indices[0]]
        field_types = {
            f"{loop.value}.role": str,
            f"{loop.value}.content": str,
            **_LOOP_TYPES,
        }
        self._fields = tuple(field_types)
        self._opening = compiler.statement(
            Node("block", children=statements[: loop_indices[0]]), types
        )
        self._turn = compiler.statement(loop.children[0], types | field_types)
        self._closing = compiler.statement(
            Node("block", children=statements[loop_indices[0] + 1 :]), types
        )

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) messages, returning the text and the code point spans inside ``generation`` tags.

        ``messages`` may be a slice, starting at ``offset``, of a conversation with ``total`` messages.
        Concatenating the text of consecutive slices gives the text of the full conversation.
        """
        total = offset + len(messages) if total is None else total
        scope, buffer = {}, _Page()
        self._opening(scope, _Page() if offset else buffer)
        for index, (role, content) in enumerate(messages, offset):
            values = (
                self.escape(role),
                self.escape(content),
                index,
                index + 1,
                total,
                index == 0,
                index + 1 == total,
            )
            self._turn(scope | dict(zip(self._fields, values, strict=True)), buffer)
        if offset + len(messages) == total:
            self._closing(scope, buffer)
        return "".join(buffer.parts), buffer.spans
