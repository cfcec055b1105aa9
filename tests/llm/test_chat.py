"""Tests for the chat template compiler and conversation round trips. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.chat import (
    INSTRUCTION_MARKERS,
    audit_formatted,
    format_conversations,
    instruction_template,
    parse_turns,
)
from touchline.llm.template_compiler import ChatTemplate
from touchline.llm.template_syntax import Node, TemplateError
from touchline.session import create_local_dataframe, temporary_setting

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, key int, part string"
ADVERSARIAL_FRAGMENTS = [
    *INSTRUCTION_MARKERS,
    "\\",
    "\n",
    "[",
    "INST]",
    "<",
    "/s>",
    "😀",
    "{{ x }}",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def render_template(
    body, before="", after="", messages=(("user", " Hi "), ("assistant", "yo"))
):
    source = f"{before}{{% for m in messages %}}{body}{{% endfor %}}{after}"
    return ChatTemplate(source, ["<E>"], {"n": 3}).render(messages)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m['role'] | upper ~ ':' + m.content | trim }}{# note #}\n",
            "USER:Hi\nASSISTANT:yo\n",
        ),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        (
            "{% if loop.index0 % 2 == 1 and 'y' in m.content %}a{% elif n - 1 > 2 %}b{% else %}c{% endif %}",
            "ca",
        ),
        (
            "{% if loop.first %}{% set x = 'a' %}{% else %}{% set x = '}}\\n' %}{% endif %} {{- x -}} ",
            "a}}\n",
        ),
        ("{{ (n + m.content | length) % 4 }}", "31"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert render_template(body)[0] == expected


def test_generation_tags_define_loss_mask():
    body = "{% generation %}{% generation %}{{ m.content }}{% endgeneration %}.{% endgeneration %}|"
    assert render_template(body, before="😀") == ("😀 Hi .|yo.|", [(1, 6), (7, 10)])


def test_compiler_applies_constant_folding():
    source = "a{{ bos | upper }}{% if n > 2 %}{{ n + 1 }}{% else %}no{% endif %}{% for m in messages %}{% endfor %}"
    prefix, loop = ChatTemplate(source, [], {"bos": "<s>", "n": 3}).tree.children
    assert (
        prefix == Node("output", children=(Node("constant", "a<S>4"),))
        and loop.kind == "loop"
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ open('x') }}",
        "{{ m.content | eval }}",
        "{{ m.content + 1 }}",
        "{{ 1 % loop.index0 }}",
        "{% for x in messages %}{% endfor %}",
        "{% if loop.first %}{% set x = 1 %}{% endif %}{{ x }}",
        "{% set n = 1 %}",
        "{% if true %}",
        "{{ m.role",
        "{% include 'x' %}",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        render_template(body)


def test_case_conversion_cannot_inject_control_token():
    assert (
        "<E>"
        not in render_template("{{ m.content | upper }}", messages=[("user", "<e>")])[0]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=5,
    )
)
def test_conversation_round_trips_through_render_and_parse(messages):
    text, spans = instruction_template().render(messages)
    assert list(parse_turns(text)) == messages
    target_texts = [ChatTemplate.unescape(text[start:end]) for start, end in spans]
    assert target_texts == [
        content for role, content in messages if role == "assistant"
    ]


def test_edge_case_text_and_digests_are_independent_of_part_size(spark):
    expected = {
        1: [
            ("system", "s"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", "</s>"),
            ("assistant", "</s>"),
            ("", ""),
        ],
        None: [("assistant", "😀\\" * 200_000)],
        3: [
            ("user" if turn % 2 else "assistant", str(turn)) for turn in range(-5, 600)
        ],
    }
    numbered_turns = zip([0, 1, 1, 9, 9, None], expected[1], strict=True)
    rows = [
        (1, turn, role or None, text or None) for turn, (role, text) in numbered_turns
    ]
    rows += [
        (None, 4, *expected[None][0]),
        *((3, int(text), role, text) for role, text in expected[3]),
    ]
    turns_df = create_local_dataframe(
        spark, [(*row, 0, "x") for row in reversed(rows)], TURNS_SCHEMA
    )
    for part_turns in (3, 256):
        parts_df = format_conversations(turns_df, part_turns=part_turns)
        part_rows, digests = (
            sorted(parts_df.collect(), key=lambda row: row.part),
            audit_formatted(parts_df).collect(),
        )
        assert len(digests) == 3
        for conv_id, *digest in digests:
            messages = expected[conv_id]
            full_text = instruction_template().render(messages)[0]
            assert (
                "".join(row.text for row in part_rows if row.conv_id == conv_id)
                == full_text
            )
            transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
            target_text = "".join(
                text for role, text in messages if role == "assistant"
            )
            transcript_sha, target_sha = (
                hashlib.sha256(text.encode()).hexdigest()
                for text in (transcript, target_text)
            )
            assert digest == [
                len(messages),
                transcript_sha,
                len(target_text),
                target_sha,
                len(full_text),
            ]


def test_part_size_is_bounded_with_tied_null_and_duplicate_turns(spark):
    tied_turns = sorted(
        (("user", "assistant")[n % 2], f"said {n % 45}") for n in range(100)
    )
    messages = [
        ("system", "first"),
        *tied_turns,
        ("user", "later"),
        *[("assistant", "again")] * 90,
        ("user", "last"),
    ]
    turn_numbers = [0, *[20] * len(tied_turns), 50, *[None] * 91]
    rows = [
        (conv_id, turn, *message, 0, "x")
        for conv_id in (1, None)
        for turn, message in zip(turn_numbers, messages, strict=True)
    ]
    source = "{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ m.content }}{% endfor %}"
    template = ChatTemplate(source, ["<E>"], {})
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        part_rows = format_conversations(
            create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA),
            template,
            part_turns=7,
        ).collect()
    for conv_id in (1, None):
        conv_parts = sorted(
            (row.part, row.n_parts, row.text)
            for row in part_rows
            if row.conv_id == conv_id
        )
        assert [row[:2] for row in conv_parts] == [
            (part, len(conv_parts)) for part in range(len(conv_parts))
        ]
        assert "".join(text for *_, text in conv_parts) == template.render(messages)[0]
        assert max(text.count("/") for *_, text in conv_parts) == 7


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatted(
            format_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
