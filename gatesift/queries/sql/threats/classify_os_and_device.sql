-- with: agents
SELECT agent AS userAgent, uaOS, uaDevice, log_rows FROM agents
