-- Word pairs in ten lines or more whose log-likelihood ratio is significant at 0.1 %.
WITH l AS (
  SELECT row_number() OVER () AS id, list_distinct(regexp_extract_all(line, '[^ \t\n\x0B\f\r,]+')) AS w
  FROM corpus_lines WHERE NOT regexp_matches(regexp_replace(path, '^.*/', ''), '^[_.]')),
t AS (SELECT id, unnest(w) AS term FROM l),
c AS (SELECT term, count(*) AS k FROM t GROUP BY term HAVING count(*) >= 10),
f AS (SELECT id, term, k FROM t JOIN c USING (term)),
p AS (SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_lines, any_value(a.k) AS n_a, any_value(b.k) AS n_b,
             (SELECT count(*) FROM l)::DOUBLE AS n
      FROM f a JOIN f b ON a.id = b.id AND a.term < b.term GROUP BY a.term, b.term HAVING count(*) >= 10),
s AS (SELECT *, 2 * (n_lines * ln(n_lines * n / (n_a * n_b))
    + CASE WHEN n_a > n_lines THEN (n_a - n_lines) * ln((n_a - n_lines) * n / (n_a * (n - n_b))) ELSE 0 END
    + CASE WHEN n_b > n_lines THEN (n_b - n_lines) * ln((n_b - n_lines) * n / ((n - n_a) * n_b)) ELSE 0 END
    + CASE WHEN n - n_a - n_b + n_lines > 0
           THEN (n - n_a - n_b + n_lines) * ln((n - n_a - n_b + n_lines) * n / ((n - n_a) * (n - n_b))) ELSE 0 END) AS score
  FROM p)
SELECT term_a, term_b, n_lines, n_a, n_b, score FROM s WHERE n_lines > n_a * n_b / n AND score >= 10.83
