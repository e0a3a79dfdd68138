"""Type-tagged JSON images of the quote item store, decoded and re-encoded in the JVM.

Every attribute of an item image is wrapped in a type tag: ``S`` text, ``N`` a number
written as text, ``BOOL``, ``NULL``, ``M`` an object and ``L`` a list. Each object is read once,
as a map from its attributes' names to their tagged values (``read_members``); an object or a list
inside stays JSON text until it is read itself. So every attribute is carried along, known or not, at
any depth, and names are told apart by case.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags whose content is kept as JSON text.
_NESTED = ("M", "L", "SS", "NS", "BS")
_VALUE = f"struct<{', '.join(f'{tag}: string' for tag in ('S', 'N', 'BOOL', 'NULL', 'B', *_NESTED))}>"
_TEXTS = lambda *names: ", ".join(f"{name}: struct<S: string>" for name in names)
_VIOLATION = f"struct<M: struct<{_TEXTS('occurrenceDate', 'convictionDate', 'incidentCategory')}>>"
_DRIVER_TEXTS = _TEXTS("firstName", "lastName", "DOB", "licenseNumber", "licenseType")
_DRIVERS = f"array<struct<M: struct<{_DRIVER_TEXTS}, violation: struct<L: array<{_VIOLATION}>>>>>"


def read_members(text: Column) -> Column:
    """The attributes of an object, given as JSON text, as a map from name to tagged value."""
    return F.from_json(text, f"map<string, {_VALUE}>")


_PLAIN_NUMBER = "^[-]?[0-9]+([.][0-9]+)?$"
#: Zeros that say nothing, a point with nothing behind it, and the sign of zero.
_SHORTEN = (("^(-?)0+([0-9])", "$1$2"), ("([.][0-9]*?)0+$", "$1"), ("[.]$", ""), ("^-0$", "0"))


def json_string(text: Column) -> Column:
    """JSON string literal for a text value, escaped as JSON requires."""
    written = F.to_json(F.array(text))
    return F.substring(written, F.lit(2), F.length(written) - 2)


def json_key(name: str) -> str:
    """A member name as JSON key text followed by the colon."""
    return json.dumps(name) + ":"


def number_text(n_text: Column) -> Column:
    """Shortest form of a decimal number: 5.0 -> 5, 5.50 -> 5.5, 007 -> 7, -0.0 -> 0. Plain
    numbers keep all their digits; exponents are worked out to ten places."""
    text = F.trim(n_text)
    plain = F.when(text.rlike(_PLAIN_NUMBER), text).otherwise(text.try_cast("decimal(38,10)").cast("string"))
    for pattern, kept in _SHORTEN:
        plain = F.regexp_replace(plain, pattern, kept)
    return plain


_TEXT = r'"(?:[^"\\]++|\\.)*+"'
#: What compact tagged JSON is made of. A bare brace always opens a tag, as that of an object
#: belongs to its ``M``; likewise every object or list closes together with its tag.
_TOKEN = "|".join([
    r'\{"[SB]":' + _TEXT + r"\}", r'\{"N":"[^"]*+"\}', r'\{"(?:BOOL|NULL)":\w++\}', r'\{"NS":\[[^\]]*+\]\}',
    r'\{"M":\{', r'\{"(?:L|SS|BS)":\[', r"\}\}", r"\]\}", _TEXT, "[,:]"])


def plain_json(tagged: Column) -> Column:
    """Plain JSON text of a tagged value, given as compact JSON text (as ``get_json_object``
    returns it). A number that can't be read stays as text."""

    def plain(token: Column) -> Column:
        inner = lambda tag: F.substring(token, F.lit(len(tag) + 5), F.length(token) - len(tag) - 5)
        number = F.replace(inner("N"), F.lit('"'), F.lit(""))
        return (
            F.when(token.startswith('{"S":') | token.startswith('{"B":'), inner("S"))
            .when(token.startswith('{"N":'), F.coalesce(number_text(number), inner("N")))
            .when(token.startswith('{"BOOL":'), inner("BOOL"))
            .when(token.startswith('{"NULL":'), F.lit("null"))
            .when(token.startswith('{"NS":'), F.replace(inner("NS"), F.lit('"'), F.lit("")))
            .when(token.startswith('{"M":'), F.lit("{"))
            .when(token.startswith('{"'), F.lit("["))
            .when(token == "}}", F.lit("}"))
            .when(token == "]}", F.lit("]"))
            .otherwise(token)
        )

    return F.array_join(F.transform(F.regexp_extract_all(tagged, F.lit(_TOKEN), F.lit(0)), plain), "")


def plain_value(value: Column) -> Column:
    """Plain JSON text of a tagged value of ``read_members``."""
    has = lambda tag: value[tag].isNotNull()
    text = (
        F.when(has("S"), json_string(value["S"]))
        .when(has("N"), F.coalesce(number_text(value["N"]), json_string(value["N"])))
        .when(has("BOOL"), value["BOOL"])
        .when(has("B"), json_string(value["B"]))
    )
    for tag in _NESTED:
        text = text.when(has(tag), plain_json(F.concat(F.lit(f'{{"{tag}":'), value[tag], F.lit("}"))))
    return text.otherwise("null")


def plain_object(members: Column, extra: dict[str, Column]) -> Column:
    """Plain JSON text of an object with the given ``members`` (see ``read_members``).
    ``extra`` maps names to JSON text that replaces or adds a member."""
    own = F.filter(F.map_entries(members), lambda m: ~m["key"].isin(*extra))
    written = F.transform(own, lambda m: F.concat(json_string(m["key"]), F.lit(":"), plain_value(m["value"])))
    added = F.array(*[F.concat(F.lit(json_key(name)), value) for name, value in extra.items()])
    return F.concat(F.lit("{"), F.array_join(F.concat(written, added), ","), F.lit("}"))


def text_of(value: Column) -> Column:
    """The ``S`` value of a tagged scalar (null when absent or not tagged S)."""
    return value["S"]


def decimal_of(value: Column) -> Column:
    """The ``N`` value of a tagged scalar as a decimal."""
    return value["N"].try_cast("decimal(38,10)")


def drivers_of(quote: Column) -> Column:
    """The quote's driver list as plain structs, each with its violation list."""
    def violation(v):
        m = v["M"]
        return F.struct(
            m["occurrenceDate"]["S"].alias("occurrenceDate"),
            m["convictionDate"]["S"].alias("convictionDate"),
            m["incidentCategory"]["S"].alias("incidentCategory"),
        )

    def driver(d):
        m = d["M"]
        return F.struct(
            m["firstName"]["S"].alias("firstName"),
            m["lastName"]["S"].alias("lastName"),
            m["DOB"]["S"].alias("DOB"),
            m["licenseNumber"]["S"].alias("licenseNumber"),
            m["licenseType"]["S"].alias("licenseType"),
            F.transform(m["violation"]["L"], violation).alias("violation"),
        )

    return F.transform(F.from_json(quote["driver"]["L"], _DRIVERS), driver)
