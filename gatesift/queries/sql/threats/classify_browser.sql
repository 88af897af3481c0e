-- with: agents
SELECT agent AS userAgent, uaBrowser, log_rows FROM agents
