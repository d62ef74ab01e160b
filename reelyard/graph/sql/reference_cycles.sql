SELECT there.src AS episode_id, min(there.dst) AS group_id, count(*) AS group_size
FROM distances there JOIN distances back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
