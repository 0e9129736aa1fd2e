"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from fleetlife.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS = f"""
with recursive
split as (select doc_id, {_WORDS.format(text=_LOWER_CASE)} as words from documents),
places as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as i, len(words) as n from split),
shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word, 1) over in_text, lead(word, 2) over in_text) as shingle
    from places window in_text as (partition by doc_id order by i) qualify i <= greatest(n - 2, 1)
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id),
common as (
    select a.doc_id, b.doc_id as other_id, count(*) as n_common
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id group by all
),
links as materialized (
    select common.doc_id, other_id
    from common join sizes a on a.doc_id = common.doc_id join sizes b on b.doc_id = other_id
    where 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
),
reach(doc_id, reached) as (
    select doc_id, doc_id from sizes
    union
    select other_id, reached from reach join links using (doc_id) where reached < other_id
)
select doc_id, n_shingles, min(reached) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes join reach using (doc_id) group by doc_id, n_shingles
"""

QUALITY_VERDICTS = f"""
with
split as (
    select doc_id, coalesce(text, '') as text, {_WORDS.format(text="text")} as words,
        [line for line in string_split(coalesce(text, ''), chr(10)) if len({_WORDS.format(text="line")}) > 0] as lines
    from documents
),
places as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as i from split),
runs as (
    select *, list(word) over (partition by doc_id order by i rows between current row and 4 following) as run
    from places
),
starts as (select *, len(run) = 5 and count(*) over (partition by doc_id, run) > 1 as is_repeated from runs),
covered as (
    select doc_id, word, bool_or(is_repeated) over (partition by doc_id order by i rows 4 preceding) as in_repeat
    from starts
),
by_word as (
    select doc_id, sum(length(word)) as word_chars, count(*) filter (in_repeat) as n_repeat_words,
        count(*) filter (lower(trim(word, '.,;:!?"''()')) in {STOP_WORDS}) as n_stop_words
    from covered group by doc_id
),
measures as (
    select doc_id, len(words) as n_words, coalesce(word_chars, 0)::bigint as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(n_repeat_words, 0) as n_repeat_words, len(lines) as n_lines, coalesce(n_stop_words, 0) as n_stop_words
    from split left join by_word using (doc_id)
),
judged as (
    select *, concat_ws(',',
        case when n_words < 10 then 'too_short' end,
        case when 100 * n_repeat_words > 20 * n_words then 'repeated_phrases' end,
        case when word_chars not between 2.5 * n_words and 12 * n_words then 'word_length' end,
        case when 10 * n_symbols > n_words then 'symbols' end,
        case when n_words >= 50 and 50 * n_stop_words < n_words then 'few_stop_words' end,
        case when n_words >= 50 and 2 * n_dup_lines > n_lines then 'repeated_lines' end,
        case when n_words >= 50 and n_words < 3 * n_lines then 'short_lines' end
    ) as failed_rules
    from measures
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed, failed_rules = '' as kept, failed_rules
from judged
"""
