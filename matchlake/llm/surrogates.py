"""Personal data replaced by keyed surrogates of the same kind, script and format.

Every distinct entity gets one surrogate for the whole table, so mentions of the same person, address
or number still refer to each other, and different ones stay apart: a surrogate that two entities
share, or that is itself a real entity, is drawn again.  Everything is column expressions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.workspace import work_folder, written

# No letter or digit directly before or after.
ALONE, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
TITLED_NAME = (ALONE + "(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\.? "
               r"\p{Lu}[\p{L}'’-]++(?: \p{Lu}[\p{L}'’-]++){0,2}")
NUMBERS = [
    r"\+?[0-9]{1,3}[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",   # +1 (555) 010-0000
    r"\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}",                             # +44 20 5550 0000
    r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}",                                     # internet addresses
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",                                        # social security numbers
    r"(?:[0-9]{4}[ -]){3}[0-9]{1,4}",                                     # grouped card numbers
    r"[0-9]{13,19}",                                                      # card numbers
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",          # bank accounts
    r"[0-9a-fA-F]{32,}+",                                                 # access keys
    r"\([2-9][0-9]{2}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}",                      # (555) 010-0000
    r"\(0[0-9]{1,4}\)[ ./-]?[0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}",           # (030) 1234567
    r"\([1-9][0-9]\) ?[0-9]{4,5}-[0-9]{4}",                               # (11) 95550-0000
    r"(?:1[ .-])?[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}",  # 555-010-0000
    r"0[0-9]{1,4}[ /-][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}",                 # 030 1234567
]
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
PATTERN = EMAIL + "|" + ALONE + "(?:" + "|".join(NUMBERS) + ")" + END

# Letters change places within their group, so names stay pronounceable and in their script.
LETTER_GROUPS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "äöüéèêáíóúàñçß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
                 "αεηιουω", "βγδζθκλμνξπρστφχψ"]
FEMALE_ENDINGS, MALE_ENDINGS = ["a", "а", "α"], ["o", "н", "ο"]


def _draw(seed: Column, place: Column, size: int) -> Column:
    """A number below `size` from a keyed digest, another for every place in the entity."""
    at = (place % 30) * 2 + 1
    return F.conv(F.substring(seed, at, F.lit(4)), 16, 10).cast("int") % size


def _character(c: Column, seed: Column, place: Column, groups: list[str]) -> Column:
    result = F.when(c.between("0", "9"), _draw(seed, place, 10).cast("string"))
    for group in groups:
        for letters in (group, group.upper() if len(group.upper()) == len(group) else group):
            pick = F.substring(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))
            result = result.when(F.contains(F.lit(letters), c), pick)
    return result.otherwise(c)


def _scrambled(text: Column, seed: Column, groups: list[str] = LETTER_GROUPS) -> Column:
    """Digits and letters replaced by others of their kind; everything else stays."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: _character(c, seed, i, groups)), "")


def _checksum_kept(original: Column, changed: Column) -> Column:
    """`changed` with its last digit set so that a valid card number stays valid."""
    def total(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
            i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + (c.cast("int") * 2 / 10).cast("int")))
        return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))

    plain = lambda text: F.regexp_replace(text, "[^0-9]", "")
    body = F.substring(changed, F.lit(1), F.length(changed) - 1)
    digit = (10 - total(F.concat(plain(body), F.lit("0"))) % 10) % 10
    return F.when(total(plain(original)) % 10 == 0, F.concat(body, digit.cast("string"))).otherwise(changed)


def _name(word: Column, gender: Column, seed: Column) -> Column:
    """Another name of the same length, script and case; a given name's ending tells its gender."""
    changed, last = _scrambled(word, seed), F.substring(word, F.length(word), F.lit(1))
    script = F.when(last.rlike(r"\p{IsCyrillic}"), 1).when(last.rlike(r"\p{IsGreek}"), 2).otherwise(0)
    pick = lambda endings: F.get(F.array(*map(F.lit, endings)), script)
    ending = F.when(gender == "f", pick(FEMALE_ENDINGS)).when(gender == "m", pick(MALE_ENDINGS))
    ending = F.when(last.rlike(r"\p{Lu}"), F.upper(ending)).otherwise(ending)
    return F.coalesce(F.concat(F.substring(changed, F.lit(1), F.length(word) - 1), ending), changed)


def surrogate(entity: Column, gender: Column, attempt: Column, key: str) -> Column:
    """A replacement of the same kind; another one for every attempt.

    `gender` is null for anything but names.  From the sixth attempt on, the format may grow, so
    that entities never run out of surrogates.
    """
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), attempt.cast("string"), entity), 256)
    extra = F.when(attempt >= 5, F.substring(F.regexp_replace(seed, "[a-f]", ""), F.lit(1), attempt - 3)) \
        .otherwise("")
    letters = F.when(attempt >= 5, F.substring(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(1),
                                               attempt - 3)).otherwise("")
    local, domain = F.split_part(entity, F.lit("@"), F.lit(1)), F.split_part(entity, F.lit("@"), F.lit(2))
    ending = F.regexp_extract(domain, r"\.[^.]+$", 0)
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
    email = F.concat(_scrambled(local, seed), extra, F.lit("@"), _scrambled(host, F.sha2(
        F.concat(F.lit(key), F.lower(domain)), 256)), ending)
    octets = F.transform(F.split(entity, r"\."), lambda o, i: F.when(
        (F.length(o) == 3) | (attempt >= 5), 100 + _draw(seed, i * 2, 156)).when(
        F.length(o) == 2, 10 + _draw(seed, i * 2, 90)).otherwise(_draw(seed, i * 2, 10)).cast("string"))
    country = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[ .(-])|^\+|^[A-Z]{2}", 0)
    rest = F.substring(entity, F.length(country) + 1, F.length(entity))
    return F.when(gender.isNotNull(), F.concat(_name(entity, gender, seed), letters)) \
        .when(F.contains(entity, F.lit("@")), email) \
        .when(entity.rlike(r"^([0-9]{1,3}\.){3}[0-9]{1,3}$"), F.array_join(octets, ".")) \
        .when(entity.rlike("^[0-9 -]{13,}$"), F.concat(_checksum_kept(entity, _scrambled(entity, seed)), extra)) \
        .when(entity.rlike("^[0-9a-fA-F]{32,}$"), F.concat(_scrambled(entity, seed, ["abcdef"]), extra)) \
        .otherwise(F.concat(country, _scrambled(rest, seed), extra))


def titled_names(text: Column) -> Column:
    """Words of the names that follow a title, with the gender that the title tells.

    The last word is a surname and has the gender ''.
    """
    def words(match: Column) -> Column:
        parts = F.split(F.regexp_replace(match, r"^\S+ ", ""), " ")
        gender = F.when(match.rlike("^(" + "|".join(FEMALE_TITLES) + r")\b"), "f").otherwise("m")
        return F.transform(parts, lambda w, i: F.struct(
            w.alias("entity"), F.when(i < F.size(parts) - 1, gender).otherwise("").alias("gender")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0)), words))


def pattern_for(names: Column) -> Column:
    """What to replace in a text: personal data, and the names it introduces, wherever they recur."""
    recurring = F.concat(F.lit("|" + ALONE + "(?:"), F.array_join(names["entity"], "|"), F.lit(")" + END))
    return F.concat(F.lit(PATTERN), F.when(F.size(names) > 0, recurring).otherwise(""))


def distinct_surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """entity and surrogate, one to one; no surrogate is itself an entity of the table.

    Of entities that draw the same surrogate, the first in order keeps it and the others draw again.
    """
    taken = entities.select(F.col("entity").alias("surrogate"))
    settled, waiting, attempt = None, entities, 0
    while settled is None or not waiting.isEmpty():
        drawn = written(waiting.withColumn("surrogate", surrogate(
            F.col("entity"), F.col("gender"), F.lit(attempt), key)), f"{folder}/drawn-{attempt}")
        free = drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("entity").alias("entity"))
        won = written(free.select("entity", "surrogate"), f"{folder}/settled-{attempt}")
        settled = won if settled is None else settled.unionByName(won)
        taken = taken.unionByName(won.select("surrogate"))
        waiting = written(drawn.drop("surrogate").join(won, "entity", "left_anti"), f"{folder}/waiting-{attempt}")
        attempt += 1
    return settled


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """`docs` with surrogates in their texts; all other columns, and null texts, stay as they are.

    Covers e-mail and internet addresses, phone, card, account and social security numbers, access
    keys, and names that a title introduces.  The same `key` gives the same surrogates again.
    """
    folder = work_folder(docs.sparkSession, "surrogates")
    text, identity = F.col(text_column), F.xxhash64(F.col(text_column))
    names = titled_names(text)
    found = written(docs.select(F.col(id_column).alias("id"), identity.alias("text_key"), names.alias("names"),
                                text.alias("text"))
                    .select("id", "text_key", "names", F.array_distinct(F.regexp_extract_all(
                        "text", pattern_for(F.col("names")), F.lit(0))).alias("entities"))
                    .where(F.size("entities") > 0), f"{folder}/found")
    mentions = found.select("id", "text_key", "names", F.explode("entities").alias("entity")) \
        .select("id", "text_key", "entity", F.try_element_at(F.filter(
            "names", lambda n: n["entity"] == F.col("entity")), F.lit(1))["gender"].alias("gender"))
    entities = written(mentions.groupBy("entity").agg(F.max("gender").alias("gender")), f"{folder}/entities")
    table = distinct_surrogates(entities, key, folder)
    per_text = mentions.join(table, "entity").groupBy("id", "text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("surrogates"))

    kept = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), text.alias("text"),
                       identity.alias("text_key"))
    joined = kept.join(per_text.withColumnsRenamed({"id": "found_id", "text_key": "found_key"}),
                       F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    pattern = pattern_for(titled_names(F.col("text")))
    between = F.split("text", pattern, -1)
    instead = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)),
                          lambda m: F.element_at("surrogates", m))
    replaced = F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    result = F.when(F.col("surrogates").isNull(), F.col("text")).otherwise(replaced)
    return joined.select(*(result.alias(c) if c == text_column else F.col("row")[c].alias(c)
                           for c in docs.columns))


def session_key(spark: SparkSession) -> str:
    """The secret that the session's setting `spark.matchlake.surrogateKey` holds, else a new random one.

    Whoever knows the key can test guesses against the output, so it belongs in no source file.
    """
    return spark.conf.get("spark.matchlake.surrogateKey", None) or token_hex(16)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with its personal data replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs, key or session_key(spark)).select("doc_id", "text")
