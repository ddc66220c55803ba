-- What must come back from the formatted text, taken straight from the turns.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), ''
            ORDER BY turn NULLS LAST, speaker, said) AS transcript,
        string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn NULLS LAST, said) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
