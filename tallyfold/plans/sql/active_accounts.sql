SELECT id, name FROM accounts WHERE status = 'active'
