SELECT * FROM ${order_limits}
