SELECT * FROM ${service_request_rate}
