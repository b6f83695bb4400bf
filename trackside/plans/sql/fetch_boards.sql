-- uses: answers
FROM answers
