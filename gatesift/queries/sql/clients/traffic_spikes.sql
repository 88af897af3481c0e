-- with: spikes
SELECT * FROM spikes
