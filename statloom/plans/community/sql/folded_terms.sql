SELECT replace(lower(term), '’', '''') AS word, list(kind) AS kinds FROM opinion_terms GROUP BY ALL
