WITH turns AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), marked AS (
  -- Each backslash and each control string costs one more character.
  SELECT *, role IS DISTINCT FROM lag(role) OVER (
              PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS has_heading,
         [length(part) + len(regexp_extract_all(part, '\\|</part>|</turn>'))
          + coalesce(list_sum([length(run) - 2 FOR run IN regexp_extract_all(part, '###+')]), 0)
          FOR part IN [role, text]] AS escaped
  FROM turns
), joined AS (
  SELECT conv_id, count(*) AS n_turns,
         string_agg(role || chr(10) || text || chr(10), ''
                    ORDER BY turn NULLS LAST, role, text) AS said,
         string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, ''
                    ORDER BY turn NULLS LAST, role, text) AS trained,
         sum(escaped[2] + 8 + CASE WHEN has_heading
                                   THEN escaped[1] + len(regexp_extract_all(role, ': ')) + 6
                                   ELSE 0 END)::BIGINT AS formatted_chars
  FROM marked GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, formatted_chars
FROM joined
