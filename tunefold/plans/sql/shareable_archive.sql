-- Playlists as they stand in the copy of the archive to give away.
WITH names AS (
  SELECT id AS owner_id, name FROM owners
  UNION SELECT owner_id, owner_id FROM playlists),
plain AS (
  SELECT DISTINCT owner_id, translate(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM names)
SELECT sha256('share:' || p.id) AS id,
       CASE WHEN EXISTS (
         SELECT 1 FROM plain n
         WHERE n.owner_id = p.owner_id
           AND n.name = translate(regexp_replace(p.name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
         THEN '' ELSE p.name END AS name,
       '' AS description, sha256('share:' || p.owner_id) AS owner_id, p.public, p.followers, p.total_tracks
FROM (SELECT DISTINCT * FROM playlists) p
