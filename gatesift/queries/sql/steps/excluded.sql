SELECT DISTINCT trim(entry, ' ') AS address
FROM exclusion_lists, unnest(string_split(ip_list, ',')) AS entries (entry)
