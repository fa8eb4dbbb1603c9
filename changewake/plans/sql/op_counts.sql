SELECT op, count(*) AS count FROM warehouse GROUP BY ALL
