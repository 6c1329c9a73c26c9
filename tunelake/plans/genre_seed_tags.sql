-- Distinct tags containing the keyword "metal", ASCII letters compared without case.
WITH seeds AS (SELECT DISTINCT tag FROM artist_tags WHERE tag IS NOT NULL AND contains(translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'metal'))
SELECT tag FROM seeds
