-- Typed catalog: clean title, release year, genre list and external ids.
WITH m AS (SELECT movieId, title, trim(title, ' ' || chr(9) || chr(13) || chr(10)) AS t, genres FROM movies)
SELECT m.movieId,
       CASE WHEN regexp_matches(t, '\([0-9]{4}\)$') THEN trim(regexp_replace(t, '\([0-9]{4}\)$', ''), ' ' || chr(9) || chr(13) || chr(10)) ELSE t END AS title_clean,
       CASE WHEN trim(title, ' ' || chr(9) || chr(13) || chr(10)) IS NOT NULL
           AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) >= 6
           AND regexp_matches(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4), '^[0-9]{4}$')
      THEN CAST(substr(trim(title, ' ' || chr(9) || chr(13) || chr(10)), length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) - 4, 4) AS INTEGER)
      ELSE 1990 END AS releaseYear,
       coalesce(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: length(x) > 0), []) AS genres,
       l.imdbId, l.tmdbId
FROM m LEFT JOIN links l USING (movieId)
