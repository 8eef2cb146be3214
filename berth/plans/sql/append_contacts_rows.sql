-- Contact messages of senders with an account, each seq once (the generated key is left out).
SELECT m.seq, m.uid, a.email, m.message
FROM (SELECT DISTINCT * FROM contact_messages) m JOIN accounts a ON a.uid = m.uid
