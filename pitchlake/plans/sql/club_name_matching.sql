-- Names linked by one typing error or as a short form, found by comparing every two of them.
WITH RECURSIVE m AS (
  SELECT u.m FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m) u
), names AS (
  SELECT DISTINCT lower(trim(name, ' ')) AS name FROM (SELECT m.homeTeam.name AS name FROM m UNION SELECT m.awayTeam.name FROM m)
  WHERE trim(name, ' ') <> ''
), worded AS (
  SELECT name, list_filter(string_split(name, ' '), lambda w: w <> '') AS words FROM names
), links AS (
  SELECT a.name AS a, b.name AS b FROM worded a JOIN worded b ON a.name <> b.name
  WHERE (abs(length(a.name) - length(b.name)) <= 1 AND len([i for i in range(length(a.name)) if
          (length(a.name) = length(b.name) AND a.name[:i] = b.name[:i] AND a.name[i + 2:] = b.name[i + 2:])
          OR a.name[:i] || a.name[i + 2:] = b.name
          OR a.name[:i] || a.name[i + 2:i + 2] || a.name[i + 1:i + 1] || a.name[i + 3:] = b.name]) > 0)
     OR (length(b.name) = length(a.name) + 1 AND len([i for i in range(length(b.name)) if b.name[:i] || b.name[i + 2:] = a.name]) > 0)
     OR (len(a.words) >= 2 AND len(b.words) > len(a.words) AND b.words[1:len(a.words)] = a.words)
     OR (len(b.words) >= 2 AND len(a.words) > len(b.words) AND a.words[1:len(b.words)] = b.words)
), reached(name, other) AS (
  SELECT a, a FROM links UNION SELECT a, b FROM links UNION SELECT r.name, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name
