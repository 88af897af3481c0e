-- with: requests, entropies
SELECT requests.*, path, round(round(entropy, 9), 3) AS entropy
FROM requests JOIN entropies ON path = clientRequestPath
WHERE entropies.entropy >= 4.2005
QUALIFY count(DISTINCT clientIP) OVER (PARTITION BY path) >= 2
