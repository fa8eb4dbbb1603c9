from changewake.cli import main

main()
